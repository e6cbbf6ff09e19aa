"""Cross-row and cross-table integrity checks on the extracts.

Foreign keys are pre-aggregated to (key, rows) before they meet the parent's
keys, so a key held by a third of all rows, NULL included, travels through the
shuffle as a single partial count rather than as its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.specs import SPECS, TRANSACTION_TABLES

# The sixteen documented relationships: (child table, child column, parent table).
RELATIONSHIPS: tuple[tuple[str, str, str], ...] = tuple(
    (s.name, col, parent) for s in (SPECS["loads"], SPECS["trips"], SPECS["fuel_purchases"],
                                    SPECS["maintenance_records"], SPECS["delivery_events"],
                                    SPECS["safety_incidents"])
    for col, parent in s.foreign_keys.items())


def referential_integrity(tables: Mapping[str, DataFrame],
                          relationships: Sequence[tuple[str, str, str]] = RELATIONSHIPS) -> DataFrame:
    """Rows, NULL keys and orphaned keys per relationship; comparison is exact.

    Each table is scanned once: a child's foreign keys are stacked and counted
    per (column, key) on the map side, and all of them meet one union of the
    parents' keys, tagged by parent table, in a single join.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, col, parent in relationships:
        by_child.setdefault(child, []).append((col, parent))
    keys = reduce(DataFrame.unionByName, [
        tables[child].select(F.inline(F.array(*[
            F.struct(F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"),
                     F.col(col).cast("string").alias("k")) for col, parent in rels])))
        .groupBy("child_column", "parent_table", "k").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("child_table", F.lit(child))
        for child, rels in by_child.items()])
    parents = reduce(DataFrame.unionByName, [
        tables[p].select(F.lit(p).alias("parent_table"),
                         F.col(SPECS[p].id_column).cast("string").alias("k"))
        for p in sorted({parent for _, _, parent in relationships})])
    found = parents.where(F.col("k").isNotNull()).distinct().withColumn("found", F.lit(True))
    matched = keys.join(found, ["parent_table", "k"], "left")
    z = F.lit(0)
    stats = (matched.groupBy("child_table", "child_column", "parent_table")
             .agg(F.coalesce(F.sum("n"), z).cast("bigint").alias("child_rows"),
                  F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), z).cast("bigint")
                  .alias("null_keys"),
                  F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("found").isNull(), F.col("n"))), z)
                  .cast("bigint").alias("orphan_rows")))
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame(list(relationships), "child_table string, child_column string, "
                                                        "parent_table string")
    return (listed.join(stats, ["child_table", "child_column", "parent_table"], "left")
            .select("child_table", "child_column", "parent_table",
                    *[F.coalesce(c, z).cast("bigint").alias(c)
                      for c in ("child_rows", "null_keys", "orphan_rows")]))


def _measures(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DecimalType, T.DoubleType))]


def negative_measures(tables: Mapping[str, DataFrame],
                      names: Sequence[str] = tuple(s.name for s in TRANSACTION_TABLES)) -> DataFrame:
    """Every measure below 0, once per row id; NULL, NaN and zero are not reported.

    Rows are filtered before the copies are folded, so only the few offending
    rows are shuffled.
    """
    frames = []
    for name in names:
        df = tables[name]
        id_col = SPECS[name].id_column
        cols = _measures(df)
        neg = df.select(F.col(id_col).alias("row_id"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in cols])))
        frames.append(neg.where(F.col("value") < 0)
                      .select(F.lit(name).alias("table_name"), "row_id", "column_name", "value"))
    return reduce(DataFrame.unionByName, frames).distinct()


def _money(c):
    return c.cast(T.DecimalType(18, 3))


def amount_consistency(fuel: DataFrame, maintenance: DataFrame, incidents: DataFrame) -> DataFrame:
    """Rows whose stated total disagrees with the sum or product of its parts."""
    fuel_expected = F.round(F.col("gallons").try_cast(T.DecimalType(24, 6))
                            * F.col("price_per_gallon"), 3)
    parts = [
        ("fuel_purchases", fuel, "fuel_purchase_id", F.col("total_cost"), fuel_expected,
         [F.col("gallons"), F.col("price_per_gallon"), F.col("total_cost")]),
        ("maintenance_records", maintenance, "maintenance_id", F.col("total_cost"),
         F.col("labor_cost") + F.col("parts_cost"),
         [F.col("labor_cost"), F.col("parts_cost"), F.col("total_cost")]),
        ("safety_incidents", incidents, "incident_id", F.col("claim_amount"),
         F.col("vehicle_damage_cost") + F.col("cargo_damage_cost"),
         [F.col("vehicle_damage_cost"), F.col("cargo_damage_cost"), F.col("claim_amount")]),
    ]
    frames = []
    for name, df, id_col, stated, expected, inputs in parts:
        present = reduce(lambda a, b: a & b, [c.isNotNull() for c in inputs])
        frames.append(
            df.where(present)
            .select(F.lit(name).alias("table_name"), F.col(id_col).alias("row_id"),
                    _money(stated).alias("stated"), _money(expected).alias("expected"))
            .where(F.col("stated") != F.col("expected")))
    out = reduce(DataFrame.unionByName, frames).distinct()
    return out.withColumn("difference", _money(F.col("stated") - F.col("expected")))


def duplicate_dispatches(trips: DataFrame) -> DataFrame:
    """Loads named by two or more distinct trips, with their first and last trip."""
    per_trip = (trips.where(F.col("load_id").isNotNull())
                .select("load_id", "trip_id", "dispatch_date").distinct())
    return (per_trip.groupBy("load_id")
            .agg(F.count_distinct("trip_id").alias("trips"),
                 F.min("trip_id").alias("first_trip_id"), F.max("trip_id").alias("last_trip_id"),
                 F.min("dispatch_date").alias("first_dispatch"),
                 F.max("dispatch_date").alias("last_dispatch"))
            .where(F.col("trips") > 1))
