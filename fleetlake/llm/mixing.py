"""A training mix with set shares per source, by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.ranges import uniform
from fleetlake.llm.text import word_count
from fleetlake.session import shared_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
#: The random order of a source is cut between cells, each about this part of it.
CELLS = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_copies: int) -> DataFrame:
    """Words to take from each source, from a table of (source, source_size, ...).

    ``total_share`` of all words is dealt by weight; the weights repeat over the sources in
    code point order, NULL last. A source stops at ``max_copies`` times its words, and what
    it can't take goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    sized = (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
             .withColumn("cap", F.col("source_size") * float(max_copies)))
    # The common level of words per unit of weight: sources are filled up in the order in which
    # they reach their caps, and the level is the highest that leaves the next one below its cap.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(everything) * total_share
    level = sized.withColumn("level", (words - before) / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (level.withColumn("level", F.max(fits).over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .drop("weight", "cap", "level"))


def mix_documents(docs: DataFrame, *, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                  max_copies: int = MAX_COPIES, text: str = "text", doc_id: str = "doc_id",
                  source: str = "source", preference: Column | None = None, seed: int = 1) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document.

    A document's expected copies are its source's target over the source's words, tilted
    towards documents with a higher ``preference`` (0 to 1; longer texts by default) without
    changing the source's expected words. Whole copies are certain. The rest is an inclusion
    probability, and each source takes the documents with the smallest random odds over
    inclusion odds until its target is reached, to within a document or a 16,384th of the source.

    The draw depends on the document and the seed only, so reruns agree; exact repeats of a
    row share their fate. NULL texts have no words and no copies beyond the certain ones.
    A NULL source is a source. Input columns named like the added ones are replaced.
    """
    size = word_count(F.col(text)).cast("long")
    liking = preference if preference is not None else F.col("size") / (F.col("size") + 500.0)
    base = (docs.withColumn("size", size)
            .withColumns({"_liking": F.coalesce(liking.cast("double"), F.lit(0.0)),
                          "_draw": uniform(F.col(doc_id), F.xxhash64(F.col(text)), seed=seed)})
            .drop("source_size", "target", "copies"))
    sizes = (base.groupBy(F.col(source).alias("source"))
             .agg(F.sum("size").alias("source_size"),
                  (F.sum(F.col("size") * F.col("_liking")) / F.sum("size")).alias("mean_liking")))
    targets = shared_table(source_targets(sizes, weights, total_share, max_copies), "mix-targets")

    drawn = _expected(base, targets, source, max_copies)
    cells = (drawn.groupBy("_source", "_cell")
             .agg(F.sum(F.col("size") * F.col("_certain")).alias("certain"),
                  F.sum(F.when(F.col("_cell") < CELLS, F.col("size")).otherwise(0)).alias("words"),
                  F.first("target").alias("target")))
    in_order = Window.partitionBy("_source").orderBy("_cell")
    left = F.col("target") - F.sum("certain").over(Window.partitionBy("_source"))
    upto = F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    cuts = (cells.withColumn("_taken", upto - F.col("words") / 2 <= left)
            .groupBy("_source").agg(F.max(F.when(F.col("_taken") & (F.col("_cell") < CELLS), F.col("_cell")))
                                    .alias("_cut")))
    cut_targets = shared_table(
        targets.join(cuts, targets["source"].eqNullSafe(cuts["_source"])).drop("_source"), "mix-cuts")
    chosen = F.coalesce((F.col("_cell") < CELLS) & (F.col("_cell") <= F.col("_cut")), F.lit(False))
    return (_expected(base, cut_targets, source, max_copies)
            .withColumn("copies", (F.col("_certain") + chosen.cast("int")).cast("int"))
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


ADDED = ("size", "source_size", "target", "copies")


def _expected(base: DataFrame, targets: DataFrame, source: str, max_copies: int) -> DataFrame:
    """Certain copies and the cell of the random order; the last cell has those not drawn at all."""
    joined = base.join(targets.withColumnRenamed("source", "_source"),
                       F.col(source).eqNullSafe(F.col("_source")))
    rate = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    tilt = F.least(rate, max_copies - rate) * (F.col("_liking") - F.coalesce("mean_liking", F.lit(0.0)))
    expected = F.greatest(F.lit(0.0), F.least(F.lit(float(max_copies)), rate + tilt))
    odds, chance = F.col("_draw") / (1 - F.col("_draw")), F.col("_expected") - F.col("_certain")
    ratio = odds * (1 - chance) / chance
    return (joined.withColumn("_expected", expected)
            .withColumn("_certain", F.floor("_expected"))
            .withColumn("_cell", F.when((chance > 0) & (F.col("size") > 0),
                                        F.least(F.lit(CELLS - 1), F.floor(ratio / (1 + ratio) * CELLS)))
                        .otherwise(CELLS)))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes."""
    return (mixed.where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy"))
