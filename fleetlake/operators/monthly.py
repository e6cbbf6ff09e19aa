"""Monthly views of lane rates, detention by customer and the driver workforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.numeric import month_start, ratio

MONEY = T.DecimalType(18, 3)


def lane_rate_benchmark(loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Per lane and month of delivered loads: earnings per typical mile against the lane's own rates."""
    sold = loads.where((F.col("load_status") == "Delivered") & F.col("load_date").isNotNull()
                       & F.col("route_id").isNotNull())
    per = (sold.groupBy("route_id", month_start("load_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("loads"), F.sum("revenue").cast(MONEY).alias("revenue"),
                F.count("revenue").alias("priced"), F.sum("fuel_surcharge").alias("surcharge"),
                F.count("fuel_surcharge").alias("surcharged")))
    lanes = routes.select("route_id", "typical_distance_miles", "base_rate_per_mile", "fuel_surcharge_rate")
    miles = F.col("typical_distance_miles")
    return (per.join(lanes, "route_id")
            .withColumn("revenue_per_mile", ratio(F.col("revenue"), miles * F.col("priced")))
            .withColumn("surcharge_per_mile", ratio(F.col("surcharge"), miles * F.col("surcharged")))
            .select("route_id", "month", "loads", "revenue", "revenue_per_mile", "surcharge_per_mile",
                    "base_rate_per_mile", "fuel_surcharge_rate",
                    ratio(F.col("revenue_per_mile"), F.col("base_rate_per_mile")).alias("rate_to_base"),
                    ratio(F.col("surcharge_per_mile"), F.col("fuel_surcharge_rate")).alias("surcharge_to_rate")))


def detention_by_customer_month(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Per customer and schedule month: pickups, deliveries and the hours detained at each."""
    stops = events.where(F.col("event_type").isin("Pickup", "Delivery") & F.col("load_id").isNotNull()
                         & F.col("scheduled_datetime").isNotNull())
    pickup = F.col("event_type") == "Pickup"
    per_load = (stops.groupBy("load_id", month_start("scheduled_datetime").alias("month"))
                .agg(F.count_if(pickup).alias("p"), F.count_if(~pickup).alias("d"),
                     F.sum(F.when(pickup, F.col("detention_minutes"))).alias("pm"),
                     F.sum(F.when(~pickup, F.col("detention_minutes"))).alias("dm")))
    owners = loads.where(F.col("customer_id").isNotNull()).select("load_id", "customer_id")
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("pm", "dm")}
    return (per_load.join(owners, "load_id").groupBy("customer_id", "month")
            .agg(F.sum("p").alias("pickups"), F.sum("d").alias("deliveries"),
                 (total["pm"] / 60).alias("pickup_detention_hours"),
                 (total["dm"] / 60).alias("delivery_detention_hours"),
                 ((total["pm"] + total["dm"]) / 60).alias("detention_hours")))


def driver_turnover(drivers: DataFrame) -> DataFrame:
    """Per calendar month: drivers hired and terminated, those active at its end and their mean tenure.

    A driver is active from the month of hire until the month before the termination. So each
    driver adds one entry and one exit, which are summed by month; the running sums go over one
    row per month of the calendar.
    """
    hired, left = month_start("hire_date"), month_start("termination_date")
    stays = F.col("hire_date").isNotNull() & F.coalesce(left > hired, F.lit(True))
    day = F.unix_date("hire_date")
    # (month, hires, terminations, change of active drivers, change of the sum of their hire days)
    entry = F.struct(hired.alias("month"), F.lit(1).alias("hires"), F.lit(0).alias("terminations"),
                     F.when(stays, 1).otherwise(0).alias("joined"), F.when(stays, day).otherwise(0).alias("days"))
    leave = F.struct(left.alias("month"), F.lit(0).alias("hires"), F.lit(1).alias("terminations"),
                     F.when(stays, -1).otherwise(0).alias("joined"), F.when(stays, -day).otherwise(0).alias("days"))
    changes = (drivers.select(F.inline(F.array(entry, leave))).where(F.col("month").isNotNull())
               .groupBy("month").agg(*[F.sum(c).alias(c) for c in ("hires", "terminations", "joined", "days")]))
    calendar = (changes.agg(F.min("month").alias("first"), F.max("month").alias("last"))
                .where(F.col("first").isNotNull())
                .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(changes, "month", "left").na.fill(0)
    running = (filled.withColumn("active_drivers", F.sum("joined").over(so_far))
               .withColumn("hire_days", F.sum("days").over(so_far)))
    end_day = F.unix_date(F.last_day("month"))
    return running.select("month", "hires", "terminations", "active_drivers",
                          ratio(end_day * F.col("active_drivers") - F.col("hire_days"), F.col("active_drivers"))
                          .alias("avg_tenure_days"))
