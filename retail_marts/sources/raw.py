"""The shop's raw snapshot tables, stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..tables import ALL, TableSpec


def load_raw(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one raw table with the spec's declared schema, never an inferred one.

    Declaring the schema also spares reading file footers while planning.
    """
    return spark.read.schema(spec.schema).parquet(f"{data_dir.rstrip('/')}/{spec.raw_name}.parquet")


def load_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All six raw tables keyed by their lake names."""
    return {spec.name: load_raw(spark, data_dir, spec) for spec in ALL}


LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("entity", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType())])


def load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed source lines: one row per line of every delivered file."""
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{data_dir.rstrip('/')}/landing_lines.parquet")
