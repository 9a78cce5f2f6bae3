"""Spread documents over shards by a consistent-hash ring with bounded loads.

Each shard owns many virtual nodes on a ring. A document belongs to the first
node clockwise from the hash of its id. Every shard may hold only its even
part of all documents; those that find their shard full continue clockwise to
the next node whose shard has room. So loads are even, and adding a shard
moves few documents besides those that the new shard takes.

The ring has a fixed number of cells. Where documents go depends only on how
many lie in each cell, so the walk round the ring is planned on those counts
(at most ``CELLS`` numbers) and every document then finds its shard from its
cell and its rank within it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS_LOG2 = 14
CELLS = 1 << CELLS_LOG2


def ring_nodes(shards: int, nodes_per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def cell(shard: int, node: int) -> int:
        digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
        return int.from_bytes(digest[:8], "big") % CELLS
    return sorted((cell(s, v), s) for s in range(shards) for v in range(nodes_per_shard))


def plan_ring(counts: dict[int, int], shards: int,
              nodes_per_shard: int = 64) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each cell go to which shard.

    Returns rows (cell, first rank, end rank, shard, slot of the first rank).
    Shards take one document more or less than each other at most. Documents
    nearer to a node go before those that overflowed from further back.
    """
    nodes = ring_nodes(shards, nodes_per_shard)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    arcs: list[list[int]] = [[] for _ in nodes]  # the cells that lead to each node
    node = 0
    for cell in range(CELLS):
        while node < len(nodes) and nodes[node][0] < cell:
            node += 1
        arcs[node % len(nodes)].append(cell)
    waiting = [sum(counts.get(c, 0) for c in cells) for cells in arcs]
    parts: list[list[tuple[int, int, int]]] = [[] for _ in nodes]  # (documents, shard, first slot)
    step = 0
    while any(waiting):
        for arc, left in enumerate(waiting):
            shard = nodes[(arc + step) % len(nodes)][1]
            if n := min(left, room[shard]):
                parts[arc].append((n, shard, filled[shard]))
                room[shard] -= n
                filled[shard] += n
                waiting[arc] -= n
        step += 1
    rows = []
    for cells, given in zip(arcs, parts):
        given = list(reversed(given))
        for cell in cells:
            rank, end = 0, counts.get(cell, 0)
            while rank < end:
                n, shard, slot = given.pop()
                used = min(n, end - rank)
                rows.append((cell, rank, rank + used, shard, slot))
                rank += used
                if used < n:
                    given.append((n - used, shard, slot + used))
    return rows


def shard_documents(docs: DataFrame, shards: int = 16, nodes_per_shard: int = 64) -> DataFrame:
    """Give every document a shard and a gapless slot within it.

    Reads ``doc_id`` (unique) and ``text``. Returns ``doc_id``, ``size``
    (UTF-8 bytes plus 1; a null text has none), ``text_crc32``, ``shard`` and
    ``slot``. Shard row counts differ by one at most, whatever the texts;
    copies of a text are spread like any documents. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    place = F.xxhash64("doc_id")
    cell = F.shiftrightunsigned(place, 64 - CELLS_LOG2).cast("int")
    # Bounded by the ring: one count per cell.
    counts = {r["cell"]: r["count"] for r in docs.select(cell.alias("cell")).groupBy("cell").count().collect()}
    plan = spark.createDataFrame(plan_ring(counts, shards, nodes_per_shard),
                                 "ring_cell int, first_rank long, end_rank long, shard int, first_slot long")
    text = F.coalesce("text", F.lit(""))
    ranked = (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"),
                          place.alias("place"), cell.alias("cell"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("place", "doc_id")) - 1))
    here = ((F.col("cell") == F.col("ring_cell")) & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("end_rank")))
    return (ranked.join(F.broadcast(plan), here)
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot")))
