"""Lake tables addressed by path, replaced whole on each write.

A Parquet table is a folder of versions, ``<path>/_versions/<id>/``, and
readers see the newest version whose write job committed (Spark marks a
committed output folder with ``_SUCCESS``). A write that fails half way
therefore leaves the previous rows visible, never an empty or partial table.
Older versions stay until :func:`prune_table` deletes them. With ``fmt="delta"``
the same calls go to Delta Lake, which keeps its own transaction log.

Two kinds of overwrite exist: the checked one refuses a result whose column
names (compared without case) or types differ from the stored schema; the
replacing one accepts a new schema.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS = "_versions"
_written: set[str] = set()  # version folders that this process wrote, whole or in part


class SchemaMismatchError(ValueError):
    """Raised when a checked overwrite meets a different schema."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing (a stream needs its folder to exist)."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of the table at ``path``, if any."""
    fs, base = _fs(spark, f"{path.rstrip('/')}/{VERSIONS}")
    if not fs.exists(base):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()),
                   reverse=True)
    jvm = spark.sparkContext._jvm
    for name in names:
        marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{VERSIONS}/{name}/_SUCCESS")
        if fs.exists(marker):
            return f"{path.rstrip('/')}/{VERSIONS}/{name}"
    return None


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current rows of the table at ``path``."""
    if fmt == "delta":
        return spark.read.format("delta").load(path)
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.format(fmt).load(version)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    if fmt == "delta":
        fs, p = _fs(spark, f"{path.rstrip('/')}/_delta_log")
        return fs.exists(p)
    return current_version(spark, path) is not None


def same_schema(a: T.StructType, b: T.StructType) -> bool:
    """Column names equal without case, in order, with equal types."""
    if len(a.fields) != len(b.fields):
        return False
    return all(x.name.lower() == y.name.lower() and x.dataType == y.dataType
               for x, y in zip(a.fields, b.fields))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    replace_schema: bool = False) -> None:
    """Replace every row of the table at ``path`` with ``df``.

    Unless ``replace_schema`` is set, a stored table with another schema
    makes this raise :class:`SchemaMismatchError` before anything is written.
    """
    spark = df.sparkSession
    if not replace_schema and table_exists(spark, path, fmt):
        stored = read_table(spark, path, fmt).schema
        if not same_schema(stored, df.schema):
            raise SchemaMismatchError(
                f"table at {path} has columns {stored.simpleString()}, "
                f"the new rows have {df.schema.simpleString()}")
    if fmt == "delta":
        (df.write.format("delta").mode("overwrite")
           .option("overwriteSchema", "true" if replace_schema else "false").save(path))
        return
    version = f"{path.rstrip('/')}/{VERSIONS}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    try:
        df.write.format(fmt).mode("errorifexists").save(version)
    finally:
        _written.add(version)


def prune_table(spark: SparkSession, path: str) -> tuple[int, int]:
    """Delete versions of a Parquet table that no reader needs any more.

    Those are all but the current one, and what failed writes left. Only
    folders that this process wrote are deleted; versions from other runs stay
    and are counted. The current version is never touched, so the table can be
    read throughout, and a call that stops half way is simply repeated. Call it
    when nothing reads rows of an earlier version any more. Returns (versions
    left, bytes freed).
    """
    base = f"{path.rstrip('/')}/{VERSIONS}"
    fs, folder = _fs(spark, base)
    current = current_version(spark, path)
    found = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []
    left, freed = 0, 0
    for version in found:
        name = f"{base}/{version.getName()}"
        if name == current or name not in _written:
            left += 1
            continue
        size = fs.getContentSummary(version).getLength()
        if fs.delete(version, True):
            _written.discard(name)
            freed += size
        else:
            left += 1
    return left, freed
