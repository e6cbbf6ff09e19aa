"""The dashboards' figures for every combination of their dimensions, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numeric import month_start, ratio
from fleetlake.operators.joins import left_join_spread
from fleetlake.operators.kpi import billed
from fleetlake.operators.model import completed

DIMENSIONS = ("month", "customer_type", "load_type", "origin_state")


def kpi_cube(loads: DataFrame, customers: DataFrame, routes: DataFrame, trips: DataFrame, events: DataFrame) -> DataFrame:
    """One row per set of dimensions (``grouped_by``) and combination of their values, NULL being a value.

    Trips and deliveries are added up by load first, so a load counts once. Loads are then added up by
    customer and finest combination before the sixteen subtotals copy them.
    """
    driven = (completed(trips).where("load_id is not null").groupBy("load_id").agg(F.sum("actual_distance_miles").alias("miles")))
    on_time = F.col("on_time_flag")
    delivered = (events.where((F.col("event_type") == "Delivery") & on_time.isNotNull() & F.col("load_id").isNotNull())
                 .groupBy("load_id").agg(F.count("*").alias("deliveries"), F.count_if(on_time).alias("on_time")))
    known = left_join_spread(loads, customers.select("customer_id", "customer_type"), "customer_id", "customer_id", "load_id")
    known = left_join_spread(known, routes.select("route_id", "origin_state"), "route_id", "route_id", "load_id")
    per_load = (known.join(driven, "load_id", "left").join(delivered, "load_id", "left")
                .withColumns({"month": month_start("load_date"), "billed": billed()}))
    sums = ("billed", "miles", "deliveries", "on_time")
    finest = per_load.groupBy(*DIMENSIONS, "customer_id").agg(
        F.count("*").alias("loads"), *[F.sum(c).alias(c) for c in sums])
    names = F.array_join(F.array_compact(F.array(*[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])), ",")
    zero = F.lit(0).cast("bigint")
    cube = finest.cube(*DIMENSIONS).agg(
        names.alias("grouped_by"), F.sum("loads").alias("loads"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(18,3)").alias("billed"),
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in sums[1:]])
    return cube.where("loads > 0").select("grouped_by", *DIMENSIONS, "loads", "customers", "billed", "miles", "deliveries",
                                          ratio(F.col("on_time"), F.col("deliveries")).alias("on_time_rate"))
