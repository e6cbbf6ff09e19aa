"""Names that differ by a few typing errors, found without comparing every two names.

A typing error changes at most ``GRAM`` of a name's runs of ``GRAM`` characters. So of two names
within ``max_edits`` errors, the rarest ``GRAM * max_edits + 1`` runs of each must have one in
common, and only names that share such a rare run are compared. Names with fewer runs than
that meet in what is left of them after deleting as many characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.graph import evenly_spaced
from fleetlake.session import shared_table

GRAM = 3


def similar_customer_names(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different customer names at most ``max_edits`` typing errors apart, with their numbers of ids."""
    named = (customers.where(F.col("customer_id").isNotNull())
             .select("customer_id", F.lower(evenly_spaced(F.col("customer_name"))).alias("name")).where("name != ''"))
    names = named.groupBy("name").agg(F.count_distinct("customer_id").alias("ids"))
    return similar_texts(names, "name", max_edits).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "edits",
        F.col("a.ids").alias("ids_a"), F.col("b.ids").alias("ids_b"))


def similar_texts(texts: DataFrame, text: str, max_edits: int) -> DataFrame:
    """(a, b, edits): rows of ``texts``, each a struct, whose texts are at most ``max_edits`` errors apart.

    The texts must be distinct and not NULL; ``a`` has the smaller one.
    """
    rows = texts.select(F.struct(F.col(text).alias("_text"), *texts.columns).alias("row"), F.length(text).alias("length"),
                        F.array_distinct(_grams(F.col(text))).alias("grams"))
    rows = shared_table(rows, "texts-with-grams")
    enough = F.size("grams") > GRAM * max_edits
    few = rows.where(~enough).select("row", F.explode(_shortened(F.col("row._text"), max_edits)).alias("key"))
    left, right = few.withColumnRenamed("row", "a"), few.withColumnRenamed("row", "b")
    found = left.join(right, "key").where("a._text < b._text").select("a", "b").unionByName(
        _sharing_rare_grams(rows, max_edits))
    edits = F.levenshtein("a._text", "b._text", max_edits)  # -1 beyond the limit
    return (found.withColumn("edits", edits).where("edits >= 0").distinct()
            .select(F.col("a").dropFields("_text").alias("a"), F.col("b").dropFields("_text").alias("b"), "edits"))


def _sharing_rare_grams(rows: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of texts that share one of their rarest runs and are about as long."""
    every = rows.select("row", "length", F.explode("grams").alias("gram"))
    counts = every.groupBy("gram").agg(F.count("*").alias("n"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("n", "gram"))), 1, GRAM * max_edits + 1)
    prefixes = (every.join(counts, "gram").groupBy("row", "length").agg(rarest.alias("rarest"))
                .select("row", "length", F.explode("rarest.gram").alias("gram")))
    # The longer text, or the greater of two equally long ones, looks for the other.
    longer = prefixes.select(F.col("row").alias("x"), "gram", "length")
    shorter = prefixes.select(F.col("row").alias("y"), "gram", F.posexplode(F.sequence(
        F.col("length"), F.col("length") + max_edits)).alias("less", "length"))
    pairs = longer.join(shorter, ["gram", "length"]).where("less > 0 or y._text < x._text")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def _grams(text: Column) -> Column:
    """All runs of ``GRAM`` characters; a shorter text is one run."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))),
                       lambda i: F.substring(text, i, F.lit(GRAM)))


def _shortened(text: Column, deletions: int) -> Column:
    """The text and all that deleting up to so many characters leaves of it."""
    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(
            F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    left = F.array(text)
    for _ in range(deletions):
        left = F.array_distinct(F.concat(left, F.flatten(F.transform(left, without_one))))
    return left
