"""Exact search for the highest inner products with M-trees.

Inner products are turned into distances: with one more component each vector
gets the length of the longest one, and then the nearest vectors to a query are
those with the highest inner product. Vectors go to the nearest of a few pivots,
and large groups are split into shards of bounded size. Each shard is an M-tree:
pages of at most ``PAGE`` entries, each with its distance to the page's pivot,
and inner entries with the radius that covers all below.

A query first searches the group it is nearest to. Its k-th best score there
rules out all groups whose radius ends farther away, and it visits the others.
Within a tree a block of queries opens pages in order of their smallest possible
distance. Each page drops the queries for which that exceeds their k-th best so
far, and skips the entries that the triangle bound from the stored distance to
the pivot rules out for all.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

PAGE = 128
FANOUT = 16
SHARD_ROWS = 5_000
MOST_GROUPS = 2_048
SAMPLE = 20_000
QUERY_BLOCK = 1_000
SLACK = 2e-6  # of the largest distance, for rounding
NOTHING = np.iinfo(np.int64).min


def scaled(vector: Column, factor: int = 256) -> Column:
    """Each component times ``factor``, rounded down; null for unusable vectors.

    A vector that is null, empty, or has a null or non-finite component is
    unusable.
    """
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor))
    return F.when(finite & (F.size(vector) > 0), whole)


@dataclass
class Node:
    """A page: entries' points and their distances to the page's pivot.

    A leaf has ``ids``; an inner page has covering ``radii`` and ``children``.
    """

    points: np.ndarray
    from_pivot: np.ndarray
    ids: np.ndarray | None = None
    radii: np.ndarray | None = None
    children: list[Node] | None = None


def spread_out(points: np.ndarray, first: int, count: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Up to ``count`` points far apart, the nearest of them to each point, and its distance.

    Each is the farthest from those before.
    """
    chosen = [first]
    nearest, part = distances(points, points[first:first + 1])[:, 0], np.zeros(len(points), np.int64)
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        away = distances(points, points[chosen[-1:]])[:, 0]
        part[away < nearest] = len(chosen) - 1
        nearest = np.minimum(nearest, away)
    return chosen, part, nearest


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Of all ``points`` to all ``others``, by one matrix product."""
    square = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", others, others) - 2 * points @ others.T
    return np.sqrt(np.maximum(0, square))


def build(points: np.ndarray, ids: np.ndarray, pivot: np.ndarray) -> Node:
    """An M-tree over ``points``, loaded top down round spread-out pivots."""
    away = distances(points, pivot[None])[:, 0]
    if len(points) <= PAGE:
        return Node(points, away, ids=ids)
    chosen, part, near = spread_out(points, int(away.argmax()), FANOUT)
    if len(chosen) == 1 or np.bincount(part).max() == len(points):  # too much alike: any split will do
        chosen, part = chosen[:1] * FANOUT, np.arange(len(points)) * FANOUT // len(points)
        near = distances(points, points[chosen[:1]])[:, 0]
    members = [np.flatnonzero(part == i) for i in range(len(chosen))]
    return Node(points[chosen], away[chosen], radii=np.array([near[m].max(initial=0) for m in members]),
                children=[build(points[m], ids[m], points[c]) for c, m in zip(chosen, members)])


class Search:
    """The best ``k`` scores of a block of queries, found so far.

    ``queries`` are whole numbers, ``longest`` the squared length of all points,
    and ``least`` scores that at least ``k`` vectors are known to reach.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, longest: float, k: int):
        self.whole, self.query_ids, self.k = queries, query_ids, k
        self.points = np.column_stack([queries, np.zeros(len(queries))])
        lengths = np.einsum("ij,ij->i", self.points, self.points)
        self.reach = lengths + longest
        self.slack = SLACK * np.sqrt(self.reach)
        # Sums of whole numbers up to 2**53 are exact as doubles, larger ones are not.
        most = np.sqrt(lengths * longest)
        self.unsure = np.where(most < 2**52, 0, most * queries.shape[1] * 1e-15)
        self.least = least
        self.scores = np.full((len(queries), k), NOTHING)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.compared = 0

    def limits(self, rows: np.ndarray) -> np.ndarray:
        """Distances beyond which nothing can be among the best."""
        worst = np.maximum(self.scores[rows, -1], self.least[rows])
        far = np.sqrt(np.maximum(0, self.reach[rows] - 2.0 * worst)) + self.slack[rows]
        return np.where(worst == NOTHING, np.inf, far)

    def add(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        self.compared += len(rows) * len(ids)
        scores = self.points[rows, :-1] @ points[:, :-1].T
        worst = np.maximum(self.scores[rows, -1], self.least[rows])
        q, p = np.nonzero((scores >= (worst - self.unsure[rows])[:, None]) & (ids != self.query_ids[rows, None]))
        if not len(q):
            return
        exact = np.einsum("ij,ij->i", self.whole[rows[q]], points[p, :-1].astype(np.int64))
        touched = np.unique(rows[q])
        owner = np.concatenate([rows[q], np.repeat(touched, self.k)])
        score = np.concatenate([exact, self.scores[touched].ravel()])
        found = np.concatenate([ids[p], self.ids[touched].ravel()])
        order = np.lexsort((found, ~score, owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        order = order[place < self.k]
        self.scores[touched] = score[order].reshape(-1, self.k)
        self.ids[touched] = found[order].reshape(-1, self.k)

    def run(self, root: Node, pivot: np.ndarray) -> None:
        every = np.arange(len(self.whole))
        pages = [(0.0, 0, root, every, np.zeros(len(every)), distances(self.points, pivot[None])[:, 0])]
        opened = 0
        while pages:
            _, _, page, rows, nearest, to_pivot = heapq.heappop(pages)
            limits = self.limits(rows)
            still = nearest <= limits
            rows, limits, to_pivot = rows[still], limits[still], to_pivot[still]
            if not len(rows):
                continue
            radii = 0 if page.ids is not None else page.radii
            some = np.flatnonzero((page.from_pivot + radii >= (to_pivot - limits).min())
                                  & (page.from_pivot - radii <= (to_pivot + limits).max()))
            if page.ids is not None:
                self.add(rows, page.points[some], page.ids[some])
                continue
            to_child = distances(self.points[rows], page.points[some])
            for i, d in zip(some.tolist(), to_child.T):
                nearest = np.maximum(0, d - page.radii[i])
                go = nearest <= limits
                if go.any():
                    opened += 1
                    heapq.heappush(pages, (float(nearest[go].min()), opened, page.children[i], rows[go], nearest[go], d[go]))


def _matrix(vectors: pd.Series, wide: int) -> np.ndarray:
    """Rows of whole numbers; short vectors end in zeros."""
    return np.stack([np.pad(np.asarray(v, np.int64)[:wide], (0, max(0, wide - len(v)))) for v in vectors])


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long."""
    points = vectors.astype(float)
    return np.column_stack([points, np.sqrt(np.maximum(0, longest - np.einsum("ij,ij->i", points, points)))])


def index_vectors(vectors: DataFrame, pivots: np.ndarray, wide: int, longest: float) -> DataFrame:
    """M-trees of at most about ``SHARD_ROWS`` vectors: ``cell``, ``part``, ``radius``, ``tree``.

    ``cell`` is the number of the nearest pivot. Cells with many vectors have
    several parts.
    """
    spark = vectors.sparkSession

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(cell=distances(lifted(_matrix(rows["vector"], wide), longest), pivots).argmin(axis=1))

    placed = vectors.mapInPandas(assign, "vec_id long, vector array<long>, cell long")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts"))  # a row per pivot

    def load(rows: pd.DataFrame) -> pd.DataFrame:
        points, pivot = lifted(_matrix(rows["vector"], wide), longest), pivots[rows["cell"].iloc[0]]
        tree = build(points, rows["vec_id"].to_numpy(), pivot)
        return pd.DataFrame({"cell": rows["cell"].iloc[:1], "part": rows["part"].iloc[:1],
                             "radius": [distances(points, pivot[None]).max()], "tree": [pickle.dumps(tree)]})

    return (placed.join(F.broadcast(parts), "cell")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
            .groupBy("cell", "part").applyInPandas(load, "cell long, part long, radius double, tree binary"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Both tables have ``vec_id`` and ``vector``, a list of whole numbers whose
    products must add up to less than 2**63; rows with a null vector take no
    part. A query is not its own result. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and with fewer than
    ``k`` candidates all are returned. Of equal vectors only the ``k`` + 1
    smallest ids can be results, so no more enter the index. Without vectors or
    without queries the result is empty.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.where("vector is not null").select("vec_id", "vector")
    queries = queries.where("vector is not null").select(F.col("vec_id").alias("query_id"), "vector")
    alike = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = vectors.withColumn("copy", alike).where(F.col("copy") <= k + 1).drop("copy")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n, longest, wide = vectors.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    longest, wide = longest or 0.0, wide or 0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    pivots = np.zeros((1, wide + 1))
    if len(sample):
        points = lifted(_matrix(sample, wide), longest)
        pivots = points[spread_out(points, 0, min(MOST_GROUPS, math.ceil(n / SHARD_ROWS)))[0]]
    trees = index_vectors(vectors, pivots, wide, longest).checkpoint()
    radii = np.full(len(pivots), -np.inf)
    for cell, radius in trees.groupBy("cell").agg(F.max("radius")).collect():  # a row per pivot
        radii[cell] = radius
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def answer(asked: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(trees):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        search = Search(_matrix(asked["vector"], wide), asked["query_id"].to_numpy(), asked["least"].to_numpy(), longest, k)
        search.run(pickle.loads(trees["tree"].iloc[0]), pivots[trees["tree_cell"].iloc[0]])
        there = search.scores > NOTHING
        return pd.DataFrame({"query_id": np.repeat(search.query_ids, there.sum(axis=1)),
                             "vec_id": search.ids[there], "score": search.scores[there]})

    def visit(asked: DataFrame) -> DataFrame:
        """Search the cells in ``asked``: ``query_id``, ``vector``, ``least``, ``cell``."""
        asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        keys = ("cell", "part", "block")
        copies = (trees.join(asked.select("cell", "block").distinct(), "cell")
                  .select("tree", *[F.col(key).alias(f"tree_{key}") for key in keys]))
        return (asked.join(trees.select("cell", "part"), "cell").groupBy(*keys)
                .cogroup(copies.groupBy(*[f"tree_{key}" for key in keys]))
                .applyInPandas(answer, "query_id long, vec_id long, score long"))

    def cells(batches: Iterator[pd.DataFrame], home: bool) -> Iterator[pd.DataFrame]:
        """Each query with the cell it is nearest to, or with all others that may hold better vectors."""
        for rows in batches:
            if not len(rows):
                continue
            search = Search(_matrix(rows["vector"], wide), rows["query_id"].to_numpy(), rows["least"].to_numpy(), longest, k)
            away = np.where(np.isinf(radii), np.inf, distances(search.points, pivots))
            nearest = away.argmin(axis=1)
            if home:
                yield rows.assign(cell=nearest)
                continue
            open_ = (away - radii <= search.limits(np.arange(len(rows)))[:, None]) & np.isfinite(away)
            open_[np.arange(len(rows)), nearest] = False
            row, cell = np.nonzero(open_)
            yield rows.iloc[row].assign(cell=cell)

    schema = "query_id long, vector array<long>, least long, cell long"
    first = visit(queries.withColumn("least", F.lit(int(NOTHING))).mapInPandas(lambda b: cells(b, True), schema)).checkpoint()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    known = first.withColumn("rank", rank).where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    asked = queries.join(known, "query_id", "left").select("query_id", "vector", F.coalesce("least", F.lit(int(NOTHING))).alias("least"))
    found = first.unionByName(visit(asked.mapInPandas(lambda b: cells(b, False), schema)))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
