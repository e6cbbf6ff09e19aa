"""Expected loads per lane and month, from the lane's share and the season of all lanes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numeric import month_start

HISTORY_MONTHS = 24


def lane_demand_forecast(loads: DataFrame, routes: DataFrame, start: dt.date = dt.date(2024, 10, 1), months: int = 3) -> DataFrame:
    """Per lane and month from ``start`` on: the loads to expect, learned from loads dated before it.

    A single lane has few loads a month, so its own month of last year says little. Its share of all loads
    of the last two years is steadier. All lanes together give the season: last year's same month, times the
    growth of the last twelve months on the twelve before. A lane never booked expects none.
    """
    first = F.lit(start).cast("date")
    past = loads.where(F.col("load_date") < first)
    ago = F.months_between(first, month_start("load_date"))  # 1 for the month before the start
    lanes = (past.where((ago <= HISTORY_MONTHS) & F.col("route_id").isNotNull()).groupBy("route_id")
             .agg(F.count("*").alias("own")))
    season = past.groupBy(ago.cast("int").alias("ago")).agg(F.count("*").alias("n"))  # one row a month
    years = season.agg(*[F.coalesce(F.sum(F.when(F.col("ago").between(a, a + 11), F.col("n"))), F.lit(0)).alias(name)
                         for name, a in (("latest", 1), ("before", 13))])
    ahead = loads.sparkSession.range(months).select(
        F.add_months(first, F.col("id").cast("int")).alias("month"), (12 - F.col("id").cast("int")).alias("ago"))
    growth = F.when(F.col("before") > 0, F.col("latest") / F.col("before")).otherwise(1.0)
    whole = (ahead.join(season, "ago", "left").crossJoin(years)  # a single row
             .select("month", (F.coalesce("n", F.lit(0)) * growth).alias("all_lanes"),
                     (F.col("latest") + F.col("before")).alias("history")))
    share = F.coalesce(F.col("own") / F.nullif(F.col("history"), F.lit(0)), F.lit(0.0))
    return (routes.select("route_id").distinct().join(lanes, "route_id", "left").crossJoin(F.broadcast(whole))  # a row a month
            .select("route_id", "month", (share * F.col("all_lanes")).alias("expected_loads")))
