"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish
time is the number of words its source has sent up to and including it,
divided by the source's target, so all sources reach their targets at time 1.
The mix is the global order of finish times, cut where the running total
reaches the budget. A source whose target is larger than itself starts over
once it is used up, at most ``max_epochs`` times in all.

No step needs a source, or the whole mix, in one task: running totals are
taken in slices (of the shuffle order within a source, of virtual time across
sources) and shifted by the totals of the slices before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .words import word_count

# Slices per source and per unit of virtual time. They bound what one task
# sorts to a few thousandths of a source, or of the mix.
SOURCE_SLICES_LOG2 = 12
TIME_SLICES = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0),
                   share: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """Words each source should give to the mix.

    ``sources`` has one row per source: ``source``, ``source_size``. Sources
    in code-point order, null last, take the weights in turn. Together they
    get ``share`` times all words; no target exceeds ``max_epochs`` times the
    source, and what is cut off there goes to the others by weight. That is
    one common level: each target is the smaller of level x weight and its
    limit. Sources sorted by limit / weight reach their limits in that order,
    so the level follows from running sums.
    """
    everyone = Window.orderBy(F.col("source").isNull(), "source")
    w = F.element_at(F.array(*map(F.lit, weights)),
                     (F.pmod(F.row_number().over(everyone) - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = (sources.withColumn("weight", w)
               .withColumn("limit", F.col("source_size") * float(max_epochs)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    here_on = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level if exactly the sources before this one are at their limits.
    level = ((F.sum("source_size").over(whole) * share
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(here_on))
    return (limited.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.col("level"))).over(whole))
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("level") * F.col("weight"), "limit"), "limit")
                    .alias("target")))


def _running(value: Column, keys: list[str], order: list[str]) -> Column:
    return F.sum(value).over(Window.partitionBy(*keys).orderBy(*order)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def fair_mix(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
             max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """Decide how often each document enters the mix.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``size`` (words; 0 for a null
    or empty text), ``source_size``, ``target``, ``copies`` (0 to
    ``max_epochs``), ``taken`` (size x copies) and ``finish_time`` of its
    first copy. Documents without words change nothing and are never taken.
    A null source is a source of its own. Order within a source is a hash of
    ``doc_id``, so reruns agree; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    sized = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
             .withColumn("place", shuffled)
             .withColumn("slice", F.shiftright("place", 64 - SOURCE_SLICES_LOG2))
             .checkpoint())

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, max_epochs)
    earlier = _running(F.col("slice_size"), ["source"], ["slice"]) - F.col("slice_size")
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    starts = (slices.withColumn("earlier", earlier).alias("s").join(targets.alias("t"), same)
              .select(F.col("s.source").alias("source"), "slice", "earlier", "source_size", "target"))

    queued = (sized.alias("d")
              .join(starts.alias("q"), (F.col("d.slice") == F.col("q.slice"))
                    & F.col("d.source").eqNullSafe(F.col("q.source")))
              .select("doc_id", "d.source", "d.slice", "place", "size", "earlier", "source_size", "target")
              .withColumn("sent", F.col("earlier")
                          + _running(F.col("size"), ["source", "slice"], ["place", "doc_id"]))
              .select("doc_id", "size", "source_size", "target", "sent")
              .checkpoint())

    offers = (queued.where("size > 0")
              .select("doc_id", "size", "source_size", "target", "sent",
                      F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
              .withColumn("finish", (F.col("sent") + F.col("epoch") * F.col("source_size")) / F.col("target"))
              .withColumn("tick", F.floor(F.col("finish") * TIME_SLICES)))
    # Virtual time in slices: those before the budget runs out are in whole.
    # Past time 2 nothing can be taken, as every target is met at time 1.
    ticks = (offers.where(F.col("finish") < 2).groupBy("tick").agg(F.sum("size").alias("tick_size"))
             .withColumn("earlier", F.sum("tick_size").over(
                 Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, -1))))
    budget = queued.agg(F.sum("size").alias("n")).first()["n"] or 0
    last = (ticks.where(F.coalesce("earlier", F.lit(0)) <= budget * share)
            .orderBy(F.desc("tick")).select("tick", F.coalesce("earlier", F.lit(0)).alias("earlier")).first())
    last_tick, spent = (last["tick"], last["earlier"]) if last else (0, 0)
    whole = offers.where(F.col("tick") < last_tick).select("doc_id", "finish")
    total = F.sum("size").over(Window.orderBy("finish", "doc_id")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = (offers.where(F.col("tick") == last_tick).withColumn("total", total + spent)
           .where(F.col("total") <= budget * share).select("doc_id", "finish"))
    taken = whole.unionByName(cut).groupBy("doc_id").agg(F.count("*").alias("copies"),
                                                         F.min("finish").alias("finish_time"))
    copies = F.coalesce("copies", F.lit(0))
    return (queued.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken"), "finish_time"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: documents in order of finish time, repeated where taken twice.

    Options are those of :func:`fair_mix`. All columns of ``docs`` are kept.
    """
    plan = (fair_mix(docs, **options).where("copies > 0")
            .select("doc_id", "finish_time", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")))
    rows = docs.select("doc_id", F.struct("*").alias("document"))  # whatever its columns are called
    return (rows.join(plan.hint("shuffle_hash"), "doc_id").repartitionByRange("copy", "finish_time")
            .sortWithinPartitions("copy", "finish_time").select("document.*"))
