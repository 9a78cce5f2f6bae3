"""Checks on landed deliveries: per-file audit, resent files and rejected lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators import quality
from ..sources.delimited import field_count, parse_line, parse_line_as_text
from ..tables import TableSpec


def file_audit(landing: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Per landed file: lines, blank lines, header lines and rows that lost a field.

    A header line is one whose first field is the entity's id column name,
    case ignored. A bad row is any other non-blank line whose field count
    differs from the schema's or that has a non-empty field the typed parse
    turned into null. Each line is parsed with its own entity's separator
    and schema (a CASE over the entity), so the whole table is read once
    and counted in one aggregate per file.
    """
    blank = is_blank("line")
    header, bad = None, None
    for spec in specs:
        typed = parse_line(F.col("line"), spec)
        textual = parse_line_as_text(F.col("line"), spec)
        is_header = F.coalesce(F.lower(textual.getField(spec.columns[0])) == spec.key.lower(),
                               F.lit(False))
        lost = reduce(lambda a, b: a | b, [
            textual.getField(c).isNotNull() & typed.getField(c).isNull() for c in spec.columns])
        wrong_width = field_count(F.col("line"), spec.sep) != len(spec.columns)
        is_bad = ~is_header & (wrong_width | F.coalesce(lost, F.lit(False)))
        mine = F.col("entity") == spec.entity
        header = (F.when(mine, is_header) if header is None else header.when(mine, is_header))
        bad = F.when(mine, is_bad) if bad is None else bad.when(mine, is_bad)
    header = header.otherwise(F.lit(False))
    bad = bad.otherwise(F.lit(False))
    return (landing.groupBy("file_name")
                   .agg(F.first("entity").alias("entity"),
                        F.min("landed_at").alias("landed_at"),
                        F.count(F.lit(1)).alias("lines"),
                        F.count_if(blank).alias("blank_lines"),
                        F.count_if(~blank & header).alias("header_lines"),
                        F.count_if(~blank & bad).alias("bad_rows")))


def resent_files(landing: DataFrame) -> DataFrame:
    """Files whose whole content repeats a file of the same entity that landed earlier.

    Each file gets a fingerprint from aggregates over its lines (line count,
    total length and two XOR-combined 64-bit hashes of line number and
    text), so no file is ever gathered into one row. Files sharing entity
    and fingerprint are candidates; a line-by-line join against the
    earliest candidate then confirms that every line matches exactly.
    """
    h1 = F.xxhash64(F.col("line_number"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.lit("|"), F.col("line_number") * 7919)
    files = (landing.groupBy("entity", "file_name")
                    .agg(F.min("landed_at").alias("landed_at"),
                         F.count(F.lit(1)).alias("n"),
                         F.sum(F.length("line")).alias("chars"),
                         F.bit_xor(h1).alias("h1"),
                         F.bit_xor(h2).alias("h2")))
    fp = ["entity", "n", "chars", "h1", "h2"]
    first = (files.groupBy(*fp)
                  .agg(F.min(F.struct("landed_at", "file_name")).alias("o"))
                  .select(*fp, F.col("o.file_name").alias("original_file"),
                          F.col("o.landed_at").alias("original_landed_at")))
    candidates = (files.join(first, fp)
                       .where(F.col("landed_at") > F.col("original_landed_at"))
                       .select("entity", "file_name", "landed_at", "original_file",
                               "original_landed_at", "n"))
    a = landing.select("file_name", "line_number", "line")
    b = landing.select(F.col("file_name").alias("o_file"),
                       F.col("line_number").alias("o_line_number"), F.col("line").alias("o_line"))
    matched = (candidates.join(a, "file_name")
                         .join(b, (F.col("original_file") == F.col("o_file"))
                               & (F.col("line_number") == F.col("o_line_number"))
                               & (F.col("line") == F.col("o_line")))
                         .groupBy("file_name", "original_file", "landed_at", "original_landed_at", "n")
                         .agg(F.count(F.lit(1)).alias("same")))
    return (matched.where(F.col("same") == F.col("n"))
                   .select("file_name", "original_file", "landed_at", "original_landed_at"))


def reject_lines(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Parsed landed rows of one entity failing its silver rules, with file and line."""
    return (parsed.where(~quality.all_rules(spec))
                  .select("file_name", "line_number", F.lit(spec.entity).alias("entity"), "line",
                          quality.failed_rules(spec).alias("failed_rules")))
