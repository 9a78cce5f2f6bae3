"""Streaming reads of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.delimited import CSV_OPTIONS, dates_as_text, whole_date
from ..sources.raw import LANDING_SCHEMA
from ..tables import TableSpec


def entity_file_stream(spark: SparkSession, root: str, spec: TableSpec,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of one entity's delivered files as a stream, with ``file_name``.

    The schema is fixed (never inferred) and the file name comes from the
    delivery folder. Files already processed are recorded in the query's
    checkpoint, so a restarted query continues with new files only.
    """
    schema = T.StructType([*spec.schema.fields, T.StructField("file_name", T.StringType())])
    as_text, dates = dates_as_text(schema)
    reader = spark.readStream.schema(as_text).options(**CSV_OPTIONS).option("sep", spec.sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(f"{root.rstrip('/')}/entity={spec.entity}")
    return rows.withColumns({c: whole_date(F.col(c)) for c in dates})


def landing_stream(spark: SparkSession, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines (file_name, line_number, entity, line, landed_at) as a stream."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)


def file_manifest(landing: DataFrame) -> DataFrame:
    """One row per delivered file with its arrival time, for stream-static joins."""
    return landing.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
