"""Publishing stored tables to a serving database over JDBC.

A table is first stored in the lake; the database copy is then written from
the stored rows, so the result is computed once for both sinks. Any
database error propagates: the lake is already up to date and a rerun
repairs the database. Credentials live in ``properties`` and never appear
in the target's text form.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    batchsize: int = 10000
    num_partitions: int | None = None
    truncate: bool = False

    def __repr__(self) -> str:
        host = self.url.split("?")[0].split(";")[0]
        return f"JdbcTarget(url={host!r})"


def write_jdbc(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Replace ``table`` (schema-qualified, e.g. ``gold.pregunta_4``) with ``df``.

    ``num_partitions`` caps the number of concurrent connections; Spark
    coalesces the rows to that many writers. With ``truncate`` an existing
    table keeps its definition and only loses its rows.
    """
    writer = (df.write.format("jdbc")
                .option("url", target.url)
                .option("dbtable", table)
                .option("batchsize", str(target.batchsize))
                .option("truncate", "true" if target.truncate else "false"))
    if target.num_partitions:
        writer = writer.option("numPartitions", str(target.num_partitions))
    for key, value in target.properties.items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()
