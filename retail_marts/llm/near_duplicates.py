"""Link near-duplicate documents by exact search over SimHash fingerprints.

The 64 bits are cut into r + 3 groups. Two fingerprints at distance r or less
agree on at least three groups, so every three groups make a partition in which
fingerprints that agree on them share a leaf: each pair shares a leaf somewhere.

Within a leaf fingerprints are ordered by their Hamming distance to a vantage
point. By the triangle inequality two at distance r differ by at most r in it, so
each is compared only with those at a similar distance. Links only need to keep
what they connect, so a leaf gives fewer links than it has fingerprints, however
dense it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected
from ..session import ensure_checkpoint_dir
from .simhash import fingerprints

WATCHED_GROUPS = 3


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def watched_bits(max_distance: int) -> list[int]:
    """One bit mask per partition, as signed longs."""
    n = max_distance + WATCHED_GROUPS
    edges = [64 * i // n for i in range(n + 1)]
    groups = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(c)) for c in combinations(groups, WATCHED_GROUPS)]


def leaf(code: Column, watched: Column) -> Column:
    """The leaf a fingerprint falls into: its watched bits."""
    return F.xxhash64(watched, code.bitwiseAND(watched))


def link_leaf(codes: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links (one code, others) that connect all codes within ``max_distance``.

    Codes not yet reached are kept in order of their distance to a vantage
    point; each reached code is compared with those at a similar distance.
    ``codes`` are unsigned: of negative numbers numpy counts the bits of the
    absolute value.
    """
    away = np.bitwise_count(codes ^ codes[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    rest, away = codes[order], away[order]
    while len(rest):
        reached = [(rest[0], away[0])]
        rest, away = rest[1:], away[1:]
        while reached and len(rest):
            code, d = reached.pop()
            low, high = np.searchsorted(away, [d - max_distance, d + max_distance + 1])
            near = low + np.flatnonzero(np.bitwise_count(rest[low:high] ^ code) <= max_distance)
            if len(near):
                yield code, rest[near]
                reached.extend(zip(rest[near], away[near]))
                rest, away = np.delete(rest, near), np.delete(away, near)


def link_leaves(rows: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links within each leaf, of rows (leaf, fingerprint) sorted by leaf."""
    leaves, codes = np.empty(0, np.int64), np.empty(0, np.uint64)

    def link(leaves: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1]]) if len(leaves) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(leaves)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(codes[two] ^ codes[two + 1]) <= max_distance]
        a, b = [codes[two]], [codes[two + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for code, others in link_leaf(codes[start:start + size], max_distance):
                a.append(np.full(len(others), code))
                b.append(others)
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    for part in rows:
        leaves = np.r_[leaves, part["leaf"].to_numpy()]
        codes = np.r_[codes, part["fingerprint"].to_numpy().astype(np.uint64)]
        if len(leaves):
            ended = np.searchsorted(leaves, leaves[-1])  # the last leaf may go on
            yield link(leaves[:ended], codes[:ended])
            leaves, codes = leaves[ended:], codes[ended:]
    yield link(leaves, codes)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text`` (null is empty; texts without words share the
    fingerprint 0). Two fingerprints are linked if at most ``max_distance``
    bits differ. Returns ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest ``doc_id`` of the group. Copies meet as one fingerprint before any
    search. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    partitions = F.explode(F.array(*map(F.lit, watched_bits(max_distance))))
    leaves = (distinct.select("fingerprint", partitions.alias("watched"))
              .select(leaf(F.col("fingerprint"), F.col("watched")).alias("leaf"), "fingerprint")
              .repartition("leaf").sortWithinPartitions("leaf", "fingerprint"))
    links = leaves.mapInPandas(lambda rows: link_leaves(rows, max_distance), "a long, b long")
    roots = connected(links)
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
