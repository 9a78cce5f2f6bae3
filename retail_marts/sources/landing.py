"""Landed source lines and the delivered files they make up.

The landing table holds one row per line of each delivered file
(file_name, line_number, entity, line, landed_at). ``restore_files`` writes
them back as the delimited files they came from, one folder per entity and
file, so that the bronze load reads real files the same way it reads a
source drop. ``parse_landed`` parses the lines in place instead, keeping
each row's file, line number and arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank
from ..tables import TableSpec
from .delimited import parse_line, read_delimited
from .lake import make_dirs


def restore_files(landing: DataFrame, root: str) -> str:
    """Write landed lines as text files: ``root/entity=<e>/file_name=<f>/part-*``.

    All lines of one file go to one task and keep their line order, so each
    file folder holds exactly the original file. Returns ``root``.
    """
    (landing.select("entity", "file_name", "line_number", "line")
            .repartition("entity", "file_name")
            .sortWithinPartitions("entity", "file_name", "line_number")
            .select("entity", "file_name", "line")
            .write.mode("errorifexists")
            .partitionBy("entity", "file_name")
            .text(root))
    return root


def entity_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/entity={spec.entity}"


def read_restored(spark: SparkSession, root: str, spec: TableSpec,
                  with_file_name: bool = False) -> DataFrame:
    """Typed rows of every restored file of one entity.

    With ``with_file_name`` the file's name is kept as a column, read from
    the folder name.
    """
    path = entity_path(root, spec)
    make_dirs(spark, path)  # an entity without files is an empty table
    if not with_file_name:
        # The folder names still surface as a column; keep the spec's columns only.
        return read_delimited(spark, path, spec).select(*spec.columns)
    # Declaring the folder column's type keeps names that look like numbers as text.
    schema = T.StructType([*spec.schema.fields, T.StructField("file_name", T.StringType())])
    return read_delimited(spark, path, spec, schema=schema)


def parse_landed(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of one entity's landed lines, blank lines left out.

    Keeps file_name, line_number, landed_at and the original line beside
    the parsed columns.
    """
    rows = (landing.where((F.col("entity") == spec.entity) & ~is_blank("line"))
                   .select("file_name", "line_number", "landed_at", "line",
                           parse_line(F.col("line"), spec).alias("r")))
    return rows.select(*[F.col(f"r.{c}").alias(c) for c in spec.columns],
                       "file_name", "line_number", "landed_at", "line")
