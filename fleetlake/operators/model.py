"""Star schema: dimensions with stable surrogate keys, the trip fact and monthly tables.

Children of a trip (fuel purchases, delivery events, incidents) are aggregated
by trip_id before they meet the trips, so fan-out can never multiply a load's
money, and each aggregate is combined on the map side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.numeric import month_start, ratio
from fleetlake.operators.cleanse import AUDIT_COLUMN
from fleetlake.operators.joins import spread_nulls
from fleetlake.specs import SPECS

MONEY = T.DecimalType(18, 3)
UNKNOWN_KEY = 0

# Dimension name -> (source table, surrogate key column)
DIMENSIONS = {
    "dim_drivers": ("drivers", "driver_key"),
    "dim_customers": ("customers", "customer_key"),
    "dim_facilities": ("facilities", "facility_key"),
    "dim_routes": ("routes", "route_key"),
    "dim_trucks": ("trucks", "truck_key"),
    "dim_trailers": ("trailers", "trailer_key"),
}


def surrogate_key(id_col: Column) -> Column:
    """A bigint that depends on the id alone; 0 is kept for the unknown member."""
    h = F.xxhash64(id_col)
    return (F.when(id_col.isNull(), F.lit(UNKNOWN_KEY))
            .when(h == UNKNOWN_KEY, F.lit(-(2 ** 63)))
            .otherwise(h)).cast("bigint")


def build_dimension(spark: SparkSession, silver: DataFrame, table: str, key: str) -> DataFrame:
    """One row per silver row with its surrogate key, plus the all-NULL unknown member."""
    spec = SPECS[table]
    cols = [c for c in silver.columns if c != AUDIT_COLUMN]
    members = silver.select(surrogate_key(F.col(spec.id_column)).alias(key), *cols)
    unknown = spark.range(1).select(F.lit(UNKNOWN_KEY).cast("bigint").alias(key), *[
        F.lit(None).cast(silver.schema[c].dataType).alias(c) for c in cols])
    return members.unionByName(unknown)


def duplicate_surrogates(dim: DataFrame, key: str) -> DataFrame:
    """Surrogate keys held by more than one member; must be empty."""
    return dim.groupBy(key).count().where(F.col("count") > 1)


# Trips with their load's money --------------------------------------------------------------

LOAD_MONEY = ("revenue", "fuel_surcharge", "accessorial_charges")


def attribute_load_money(trips: DataFrame, loads: DataFrame) -> DataFrame:
    """Trips with their load's customer, route and money.

    The money goes to the load's trip with the smallest trip_id; its other
    trips carry 0, and a trip without a matching load has NULL money. Trips with
    no load spread over many partitions instead of one.
    """
    spread = spread_nulls(F.col("load_id"), F.col("trip_id"))
    t = trips.withColumn("_lk", spread)
    l = loads.select(F.col("load_id").alias("_lid"), "customer_id", "route_id",
                     *[F.col(c).alias(f"_load_{c}") for c in LOAD_MONEY])
    firsts = (trips.where(F.col("load_id").isNotNull()).groupBy(F.col("load_id").alias("_first_of"))
              .agg(F.min("trip_id").alias("_first_trip")))
    l = l.join(firsts, F.col("_lid") == F.col("_first_of"))
    joined = t.join(l, (F.col("_lk") == F.col("_lid")) & F.col("load_id").isNotNull(), "left")
    first = F.col("trip_id") == F.col("_first_trip")
    matched = F.col("_lid").isNotNull()
    money = [F.when(~matched, F.lit(None).cast(joined.schema[f"_load_{c}"].dataType))
             .when(first, F.col(f"_load_{c}"))
             .otherwise(F.lit(0).cast(joined.schema[f"_load_{c}"].dataType)).alias(c)
             for c in LOAD_MONEY]
    return joined.select(*trips.columns, "customer_id", "route_id", *money)


def completed(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("trip_status") == "Completed")


# Per-trip child totals ----------------------------------------------------------------------

def fuel_by_trip(fuel: DataFrame) -> DataFrame:
    return (fuel.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("fuel_purchases"),
                 F.sum("gallons").alias("fuel_gallons_purchased"),
                 F.sum("total_cost").alias("fuel_cost")))


def deliveries_by_trip(events: DataFrame) -> DataFrame:
    is_delivery = F.col("event_type") == "Delivery"
    return (events.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
            .agg(F.count_if(is_delivery).alias("deliveries"),
                 F.count_if(is_delivery & F.col("on_time_flag").isNotNull()).alias("flagged_deliveries"),
                 F.count_if(is_delivery & F.col("on_time_flag")).alias("on_time_deliveries"),
                 F.sum("detention_minutes").alias("detention_minutes")))


def damage() -> Column:
    """Vehicle plus cargo damage, a NULL part counting as 0."""
    return F.coalesce(F.col("vehicle_damage_cost"), F.lit(0)) + F.coalesce(F.col("cargo_damage_cost"), F.lit(0))


def incidents_by_trip(incidents: DataFrame) -> DataFrame:
    return (incidents.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("incidents"), F.sum(damage()).alias("damage_cost")))


def _key_of(df: DataFrame, dim: DataFrame, id_col: str, key: str, row_id: str) -> DataFrame:
    """Adds the dimension key of id_col; 0 when the id is NULL or has no member."""
    members = dim.where(F.col(key) != UNKNOWN_KEY).select(F.col(id_col).alias("_did"),
                                                          F.col(key).alias("_dkey"))
    spread = "_s_" + id_col
    j = (df.withColumn(spread, spread_nulls(F.col(id_col), F.col(row_id)))
         .join(members, F.col(spread) == F.col("_did"), "left"))
    return j.withColumn(key, F.coalesce(F.col("_dkey"), F.lit(UNKNOWN_KEY)).cast("bigint")) \
            .drop("_did", "_dkey", spread)


FACT_COLUMNS = (
    "trip_id", "load_id", "driver_key", "truck_key", "trailer_key", "customer_key", "route_key",
    "dispatch_date", "trip_status", "distance_miles", "duration_hours", "fuel_gallons_used",
    "idle_time_hours", "revenue", "fuel_surcharge", "accessorial_charges", "fuel_purchases",
    "fuel_gallons_purchased", "fuel_cost", "deliveries", "on_time_deliveries",
    "detention_minutes", "incidents", "damage_cost")


def build_trip_fact(trips: DataFrame, loads: DataFrame, fuel: DataFrame, events: DataFrame,
                    incidents: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One row per silver trip with dimension keys, its load's money and child totals."""
    t = attribute_load_money(trips, loads)
    t = (t.join(fuel_by_trip(fuel), "trip_id", "left")
         .join(deliveries_by_trip(events), "trip_id", "left")
         .join(incidents_by_trip(incidents), "trip_id", "left"))
    for dim_name, id_col in (("dim_drivers", "driver_id"), ("dim_trucks", "truck_id"),
                             ("dim_trailers", "trailer_id"), ("dim_customers", "customer_id"),
                             ("dim_routes", "route_id")):
        t = _key_of(t, dims[dim_name], id_col, DIMENSIONS[dim_name][1], "trip_id")
    zero = F.lit(0)
    return t.select(
        "trip_id", "load_id", "driver_key", "truck_key", "trailer_key", "customer_key", "route_key",
        "dispatch_date", "trip_status",
        F.col("actual_distance_miles").alias("distance_miles"),
        F.col("actual_duration_hours").alias("duration_hours"),
        "fuel_gallons_used", "idle_time_hours",
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("fuel_surcharge").cast(MONEY).alias("fuel_surcharge"),
        F.col("accessorial_charges").cast("int").alias("accessorial_charges"),
        F.coalesce(F.col("fuel_purchases"), zero).cast("bigint").alias("fuel_purchases"),
        F.coalesce(F.col("fuel_gallons_purchased"), zero).cast("double").alias("fuel_gallons_purchased"),
        F.coalesce(F.col("fuel_cost"), zero).cast(MONEY).alias("fuel_cost"),
        F.coalesce(F.col("deliveries"), zero).cast("bigint").alias("deliveries"),
        F.coalesce(F.col("on_time_deliveries"), zero).cast("bigint").alias("on_time_deliveries"),
        F.coalesce(F.col("detention_minutes"), zero).cast("bigint").alias("detention_minutes"),
        F.coalesce(F.col("incidents"), zero).cast("bigint").alias("incidents"),
        F.coalesce(F.col("damage_cost"), zero).cast(MONEY).alias("damage_cost"))


# Monthly tables -----------------------------------------------------------------------------

def _mpg_parts(miles: str, gallons: str) -> tuple[Column, Column]:
    both = F.col(miles).isNotNull() & F.col(gallons).isNotNull() & (F.col(gallons) > 0)
    return (F.sum(F.when(both, F.col(miles))), F.sum(F.when(both, F.col(gallons))))


def driver_monthly_metrics(trips: DataFrame, loads: DataFrame, events: DataFrame) -> DataFrame:
    """Per driver and dispatch month of completed trips: volume, money, fuel, on-time, idle."""
    t = completed(attribute_load_money(trips, loads)).where(
        F.col("driver_id").isNotNull() & F.col("dispatch_date").isNotNull())
    t = t.join(deliveries_by_trip(events), "trip_id", "left")
    mpg_miles, mpg_gallons = _mpg_parts("actual_distance_miles", "fuel_gallons_used")
    zero = F.lit(0)
    return (t.groupBy("driver_id", month_start("dispatch_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("trips_completed"),
                 F.coalesce(F.sum("actual_distance_miles"), zero).cast("int").alias("total_miles"),
                 F.coalesce(F.sum("revenue"), zero).cast(MONEY).alias("total_revenue"),
                 F.round(F.try_divide(mpg_miles.cast("double"), mpg_gallons), 3)
                 .cast(T.DecimalType(10, 3)).alias("average_mpg"),
                 F.round(F.coalesce(F.sum("fuel_gallons_used"), F.lit(0.0)).cast(T.DecimalType(38, 9)), 3)
                 .cast(MONEY).alias("total_fuel_gallons"),
                 ratio(F.sum("on_time_deliveries"), F.sum("flagged_deliveries"))
                 .alias("on_time_delivery_rate"),
                 F.avg("idle_time_hours").alias("average_idle_hours")))


def truck_utilization_metrics(trips: DataFrame, loads: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per truck and month with a completed trip or a maintenance record; both sides kept."""
    t = completed(attribute_load_money(trips, loads)).where(
        F.col("truck_id").isNotNull() & F.col("dispatch_date").isNotNull())
    mpg_miles, mpg_gallons = _mpg_parts("actual_distance_miles", "fuel_gallons_used")
    trip_side = (t.groupBy("truck_id", month_start("dispatch_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("trips_completed"),
                      F.sum("actual_distance_miles").alias("total_miles"),
                      F.sum("revenue").alias("total_revenue"),
                      F.round(F.try_divide(mpg_miles.cast("double"), mpg_gallons), 3).alias("average_mpg"),
                      F.sum("actual_duration_hours").alias("hours")))
    m = maintenance.where(F.col("truck_id").isNotNull() & F.col("maintenance_date").isNotNull())
    maint_side = (m.groupBy("truck_id", month_start("maintenance_date").alias("month"))
                  .agg(F.count(F.lit(1)).alias("maintenance_events"),
                       F.sum("total_cost").alias("maintenance_cost"),
                       F.sum("downtime_hours").alias("downtime_hours")))
    j = trip_side.join(maint_side, ["truck_id", "month"], "full")
    zero = F.lit(0)
    hours_in_month = F.dayofmonth(F.last_day("month")) * 24
    return j.select(
        "truck_id", "month",
        F.coalesce(F.col("trips_completed"), zero).cast("int").alias("trips_completed"),
        F.coalesce(F.col("total_miles"), zero).cast("int").alias("total_miles"),
        F.coalesce(F.col("total_revenue"), zero).cast(MONEY).alias("total_revenue"),
        F.col("average_mpg").cast(T.DecimalType(10, 3)).alias("average_mpg"),
        F.coalesce(F.col("maintenance_events"), zero).cast("int").alias("maintenance_events"),
        F.coalesce(F.col("maintenance_cost"), zero).cast(MONEY).alias("maintenance_cost"),
        F.coalesce(F.col("downtime_hours"), F.lit(0.0)).cast("double").alias("downtime_hours"),
        F.coalesce(ratio(F.col("hours"), hours_in_month), F.lit(0.0)).alias("utilization_rate"))
