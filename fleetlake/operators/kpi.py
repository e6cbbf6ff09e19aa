"""Business questions over cleansed tables.

Shared definitions: revenue is the load's revenue; billed is revenue plus fuel
surcharge plus accessorial charges, a NULL part counting as 0; a completed trip
has status Completed; a load's money goes to its trip with the smallest
trip_id. Every rate is a ratio of sums and is NULL when its denominator is 0.

Every report aggregates the big side by its join key before joining (so a
customer, facility or load with a third of all rows is folded on the map side),
and ranks or compares only aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.numeric import minutes_between, month_start, ratio
from fleetlake.operators.joins import left_join_spread
from fleetlake.operators.sequence import with_previous, with_previous_max
from fleetlake.operators.model import (
    attribute_load_money, completed, damage, deliveries_by_trip, fuel_by_trip,
)

MONEY = T.DecimalType(18, 3)


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def _sum_where(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def _both(a: str, b: str) -> Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def billed(c_rev="revenue", c_fs="fuel_surcharge", c_acc="accessorial_charges") -> Column:
    z = F.lit(0)
    return F.coalesce(F.col(c_rev), z) + F.coalesce(F.col(c_fs), z) + F.coalesce(F.col(c_acc), z)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top k rows in a total order, numbered 1..k; only k rows reach the numbering."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def fuel_cost_by_route(trips: DataFrame, loads: DataFrame, fuel: DataFrame) -> DataFrame:
    """Mean fuel cost per completed trip by its load's route; a trip with no purchase costs 0."""
    t = completed(attribute_load_money(trips, loads)).where(F.col("route_id").isNotNull())
    cost = fuel.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.sum("total_cost").alias("trip_fuel_cost"))
    per_trip = t.select("trip_id", "route_id").join(cost, "trip_id", "left")
    total = F.coalesce(F.sum("trip_fuel_cost"), F.lit(0))
    return (per_trip.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("trips"), _money(total).alias("total_fuel_cost"))
            .withColumn("avg_fuel_cost_per_trip", ratio(F.col("total_fuel_cost"), F.col("trips"))))


def top_customers(loads: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue over all their loads, ties by customer_id."""
    per = (loads.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("loads"), _money(F.sum("revenue")).alias("revenue")))
    top = _ranked(per, [F.desc_nulls_last("revenue"), F.asc("customer_id")], k)
    names = customers.select("customer_id", "customer_name")
    return (top.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "loads", "revenue", "rank_no"))


def _events_by_load(events: DataFrame) -> DataFrame:
    is_delivery = F.col("event_type") == "Delivery"
    return (events.where(F.col("load_id").isNotNull()).groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(is_delivery & F.col("on_time_flag").isNotNull()).alias("deliveries"),
                 F.count_if(is_delivery & F.col("on_time_flag")).alias("on_time"),
                 F.sum("detention_minutes").alias("detention_sum"),
                 F.count("detention_minutes").alias("detention_n")))


def customer_service_levels(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Per customer: events, flagged deliveries, on-time rate and mean detention of its loads' events."""
    per_load = _events_by_load(events).join(
        loads.select("load_id", "customer_id").where(F.col("customer_id").isNotNull()), "load_id")
    return (per_load.groupBy("customer_id")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.sum("deliveries").cast("bigint").alias("deliveries"),
                 F.sum("on_time").cast("bigint").alias("on_time"),
                 F.sum("detention_sum").alias("_ds"), F.sum("detention_n").alias("_dn"))
            .select("customer_id", "events", "deliveries", "on_time",
                    ratio(F.col("on_time"), F.col("deliveries")).alias("on_time_rate"),
                    ratio(F.col("_ds"), F.col("_dn")).alias("avg_detention_minutes")))


def _previous_month_change(monthly: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Adds col_change = this month's value less the calendar month before's (NULL if absent)."""
    prev = monthly.select(F.add_months("month", 1).alias("month"),
                          *[F.col(c).alias(f"_prev_{c}") for c in cols])
    j = monthly.join(prev, "month", "left")
    return j.select(*monthly.columns,
                    *[(F.col(c) - F.col(f"_prev_{c}")).alias(out) for c, out in cols.items()])


def seasonal_patterns(loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Monthly loads, revenue and revenue per typical route mile, with the change from the calendar month before."""
    l = loads.where(F.col("load_date").isNotNull()).select(
        month_start("load_date").alias("month"), "route_id", "revenue")
    per_route = (l.groupBy("month", "route_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"),
                      F.count("revenue").alias("n_rev")))
    r = routes.select("route_id", F.col("typical_distance_miles").alias("dist"))
    j = per_route.join(r, "route_id", "left")
    known = F.col("dist").isNotNull() & (F.col("n_rev") > 0)
    monthly = (j.groupBy("month")
               .agg(F.sum("n").cast("bigint").alias("loads"), _money(F.sum("rev")).alias("revenue"),
                    _sum_where(known, F.col("rev")).alias("_r"),
                    _sum_where(known, F.col("dist") * F.col("n_rev")).alias("_d"))
               .select("month", "loads", "revenue",
                       ratio(F.col("_r"), F.col("_d")).alias("revenue_per_route_mile")))
    return _previous_month_change(monthly, {"loads": "loads_change",
                                            "revenue_per_route_mile": "rate_change"})


def _truck_trip_totals(trips: DataFrame, loads: DataFrame) -> DataFrame:
    t = completed(attribute_load_money(trips, loads)).where(F.col("truck_id").isNotNull())
    mpg_ok = _both("actual_distance_miles", "fuel_gallons_used")
    idle_ok = _both("idle_time_hours", "actual_duration_hours")
    return (t.groupBy("truck_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("actual_distance_miles").alias("miles"),
                 F.sum("revenue").alias("revenue"),
                 _sum_where(mpg_ok, F.col("actual_distance_miles")).alias("_m"),
                 _sum_where(mpg_ok, F.col("fuel_gallons_used")).alias("_g"),
                 _sum_where(idle_ok, F.col("idle_time_hours")).alias("_i"),
                 _sum_where(idle_ok, F.col("actual_duration_hours")).alias("_h")))


def fleet_utilization(trucks: DataFrame, trips: DataFrame, loads: DataFrame) -> DataFrame:
    """Every truck with its completed trips, miles, attributed revenue, fuel economy and idle share."""
    per = _truck_trip_totals(trips, loads)
    z = F.lit(0)
    return (trucks.select("truck_id").join(per, "truck_id", "left")
            .select("truck_id", F.coalesce("trips", z).cast("bigint").alias("trips"),
                    F.coalesce("miles", z).cast("bigint").alias("miles"),
                    _money(F.coalesce("revenue", z)).alias("revenue"),
                    ratio(F.col("_m"), F.col("_g")).alias("mpg"),
                    ratio(F.col("_i"), F.col("_h")).alias("idle_share")))


def maintenance_cost_per_mile(trucks: DataFrame, trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Every truck with its maintenance spend, events, downtime, completed miles and cost per mile."""
    m = (maintenance.where(F.col("truck_id").isNotNull()).groupBy("truck_id")
         .agg(F.count(F.lit(1)).alias("maintenance_events"), F.sum("total_cost").alias("cost"),
              F.sum("downtime_hours").alias("downtime")))
    t = (completed(trips).where(F.col("truck_id").isNotNull()).groupBy("truck_id")
         .agg(F.sum("actual_distance_miles").alias("m")))
    z = F.lit(0)
    j = trucks.select("truck_id").join(m, "truck_id", "left").join(t, "truck_id", "left")
    return j.select(
        "truck_id", F.coalesce("maintenance_events", z).cast("bigint").alias("maintenance_events"),
        _money(F.coalesce("cost", z)).alias("maintenance_cost"),
        F.coalesce(F.col("downtime"), F.lit(0.0)).cast("double").alias("downtime_hours"),
        F.coalesce("m", z).cast("bigint").alias("miles"),
        ratio(F.coalesce("cost", z), F.coalesce("m", z)).alias("cost_per_mile"))


def mpg_trend(trips: DataFrame) -> DataFrame:
    """Fleet fuel economy per dispatch month and over that month and the two calendar months before."""
    t = completed(trips).where(F.col("actual_distance_miles").isNotNull()
                               & (F.col("fuel_gallons_used") > 0) & F.col("dispatch_date").isNotNull())
    monthly = (t.groupBy(month_start("dispatch_date").alias("month"))
               .agg(F.sum("actual_distance_miles").cast("bigint").alias("miles"),
                    F.sum("fuel_gallons_used").alias("gallons")))
    index = F.year("month") * 12 + F.month("month")
    # One row per calendar month: the frame is bounded by the calendar, not the data.
    w = Window.orderBy(index).rangeBetween(-2, 0)
    return monthly.select("month", "miles", "gallons",
                          ratio(F.col("miles"), F.col("gallons")).alias("mpg"),
                          ratio(F.sum("miles").over(w), F.sum("gallons").over(w)).alias("mpg_3m"))


def costliest_incidents(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The k incidents with the highest vehicle plus cargo damage, ties by incident_id."""
    d = incidents.select("incident_id", "trip_id", "driver_id", "incident_type", "incident_date",
                         _money(damage()).alias("damage"))
    return _ranked(d, [F.desc("damage"), F.asc("incident_id")], k)


def safety_rates(incidents: DataFrame, trips: DataFrame) -> DataFrame:
    """Per driver with a completed trip or an incident: incidents per million miles and preventable share."""
    inc = (incidents.where(F.col("driver_id").isNotNull()).groupBy("driver_id")
           .agg(F.count(F.lit(1)).alias("incidents"),
                F.count_if(F.col("preventable_flag")).alias("preventable"),
                F.count("preventable_flag").alias("_flagged")))
    miles = (completed(trips).where(F.col("driver_id").isNotNull()).groupBy("driver_id")
             .agg(F.sum("actual_distance_miles").alias("miles")))
    z = F.lit(0)
    j = inc.join(miles, "driver_id", "full")
    return j.select(
        "driver_id", F.coalesce("incidents", z).cast("bigint").alias("incidents"),
        F.coalesce("miles", z).cast("bigint").alias("miles"),
        ratio(F.coalesce("incidents", z) * F.lit(1_000_000), F.coalesce("miles", z))
        .alias("incidents_per_million_miles"),
        F.coalesce("preventable", z).cast("bigint").alias("preventable"),
        ratio(F.col("preventable"), F.col("_flagged")).alias("preventable_share"))


def lateness_minutes(scheduled: str, actual: str) -> Column:
    """actual less scheduled in minutes, fractions kept, on whole timestamps."""
    return minutes_between(scheduled, actual)


def facility_delays(events: DataFrame) -> DataFrame:
    """Per facility: events, mean and maximum detention, and mean lateness floored at zero."""
    minutes = lateness_minutes("scheduled_datetime", "actual_datetime")
    late = F.when(minutes.isNotNull(), F.greatest(minutes, F.lit(0.0)))
    return (events.where(F.col("facility_id").isNotNull()).groupBy("facility_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("detention_minutes").alias("avg_detention_minutes"),
                 F.max("detention_minutes").alias("max_detention_minutes"),
                 F.avg(late).alias("avg_lateness_minutes")))


def _driver_deliveries(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Flagged Delivery events per driver, through the trip each names."""
    per_trip = deliveries_by_trip(events.where(F.col("event_type") == "Delivery"))
    t = trips.where(F.col("driver_id").isNotNull()).select("trip_id", "driver_id")
    return (per_trip.join(t, "trip_id").groupBy("driver_id")
            .agg(F.sum("flagged_deliveries").cast("bigint").alias("deliveries"),
                 F.sum("on_time_deliveries").cast("bigint").alias("on_time")))


def driver_on_time(events: DataFrame, trips: DataFrame, k: int = 10) -> DataFrame:
    """The k drivers with the best on-time rate over flagged deliveries on their trips."""
    d = _driver_deliveries(events, trips).where(F.col("deliveries") > 0)
    d = d.withColumn("on_time_rate", ratio(F.col("on_time"), F.col("deliveries")))
    return _ranked(d, [F.desc("on_time_rate"), F.asc("driver_id")], k).select(
        "driver_id", "deliveries", "on_time", "on_time_rate", "rank_no")


def _driver_trip_totals(trips: DataFrame, loads: DataFrame) -> DataFrame:
    t = completed(attribute_load_money(trips, loads)).where(F.col("driver_id").isNotNull())
    mpg_ok = _both("actual_distance_miles", "fuel_gallons_used")
    rpm_ok = _both("revenue", "actual_distance_miles")
    return (t.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("actual_distance_miles").alias("miles"),
                 F.sum("fuel_gallons_used").alias("gallons"),
                 F.sum("revenue").alias("revenue"),
                 _sum_where(mpg_ok, F.col("actual_distance_miles")).alias("_mm"),
                 _sum_where(mpg_ok, F.col("fuel_gallons_used")).alias("_mg"),
                 _sum_where(rpm_ok, F.col("revenue")).alias("_rr"),
                 _sum_where(rpm_ok, F.col("actual_distance_miles")).alias("_rm")))


def driver_efficiency(trips: DataFrame, loads: DataFrame) -> DataFrame:
    """Per driver over completed trips: miles, gallons, fuel economy, attributed revenue and revenue per mile."""
    per = _driver_trip_totals(trips, loads)
    return per.select("driver_id", F.col("trips").cast("bigint").alias("trips"),
                      F.col("miles").cast("bigint").alias("miles"), "gallons",
                      ratio(F.col("_mm"), F.col("_mg")).alias("mpg"),
                      _money(F.col("revenue")).alias("revenue"),
                      ratio(F.col("_rr"), F.col("_rm")).alias("revenue_per_mile"))


def _fuel_cost_by_load(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    cost = fuel.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.sum("total_cost").alias("c"))
    return (trips.where(F.col("load_id").isNotNull()).select("trip_id", "load_id")
            .join(cost, "trip_id").groupBy("load_id").agg(F.sum("c").alias("fuel_cost")))


def _profit(per_load: DataFrame, key: str) -> DataFrame:
    z = F.lit(0)
    return (per_load.groupBy(key)
            .agg(F.count(F.lit(1)).alias("loads"), _money(F.sum("billed")).alias("billed"),
                 _money(F.coalesce(F.sum("fuel_cost"), z)).alias("fuel_cost"))
            .withColumn("profit", _money(F.col("billed") - F.col("fuel_cost")))
            .withColumn("margin", ratio(F.col("profit"), F.col("billed"))))


def route_profitability(loads: DataFrame, trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """Per lane over delivered loads: billed revenue, fuel cost of their trips, profit, margin and profit rank."""
    l = (loads.where((F.col("load_status") == "Delivered") & F.col("route_id").isNotNull())
         .select("load_id", "route_id", billed().alias("billed")))
    per_load = l.join(_fuel_cost_by_load(trips, fuel), "load_id", "left")
    per_route = _profit(per_load, "route_id")
    # Routes are few once aggregated; the ranking sorts one row per route.
    return per_route.withColumn(
        "profit_rank", F.rank().over(Window.orderBy(F.desc("profit"))).cast("int"))


def truck_age_maintenance(maintenance: DataFrame, trucks: DataFrame) -> DataFrame:
    """Maintenance events and cost per serviced truck by truck age at service."""
    t = trucks.where(F.col("model_year").isNotNull()).select("truck_id", "model_year")
    per_truck_year = (maintenance.where(F.col("truck_id").isNotNull() & F.col("maintenance_date").isNotNull())
                      .groupBy("truck_id", F.year("maintenance_date").alias("y"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("c")))
    j = per_truck_year.join(t, "truck_id")
    return (j.groupBy((F.col("y") - F.col("model_year")).cast("int").alias("age_years"))
            .agg(F.count_distinct("truck_id").alias("serviced_trucks"),
                 F.sum("n").cast("bigint").alias("maintenance_events"),
                 _money(F.sum("c")).alias("total_cost"))
            .withColumn("cost_per_truck", ratio(F.col("total_cost"), F.col("serviced_trucks"))))


def driver_scorecard(drivers: DataFrame, trips: DataFrame, loads: DataFrame, events: DataFrame,
                     incidents: DataFrame) -> DataFrame:
    """Every driver with on-time rate, fuel economy, revenue per mile and incidents per million miles."""
    tt = _driver_trip_totals(trips, loads)
    dd = _driver_deliveries(events, trips)
    inc = (incidents.where(F.col("driver_id").isNotNull()).groupBy("driver_id")
           .agg(F.count(F.lit(1)).alias("incidents")))
    z = F.lit(0)
    j = (drivers.select("driver_id", "employment_status")
         .join(tt, "driver_id", "left").join(dd, "driver_id", "left").join(inc, "driver_id", "left"))
    miles = F.coalesce("miles", z)
    return j.select(
        "driver_id", "employment_status", F.coalesce("trips", z).cast("bigint").alias("trips"),
        miles.cast("bigint").alias("miles"), ratio(F.col("_mm"), F.col("_mg")).alias("mpg"),
        ratio(F.col("_rr"), F.col("_rm")).alias("revenue_per_mile"),
        F.coalesce("deliveries", z).cast("bigint").alias("deliveries"),
        ratio(F.col("on_time"), F.col("deliveries")).alias("on_time_rate"),
        F.coalesce("incidents", z).cast("bigint").alias("incidents"),
        ratio(F.coalesce("incidents", z) * F.lit(1_000_000), miles).alias("incidents_per_million_miles"))


def customer_profitability(loads: DataFrame, trips: DataFrame, fuel: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """Per customer over delivered loads: billed revenue, fuel cost, profit, margin and share of all billing."""
    l = (loads.where((F.col("load_status") == "Delivered") & F.col("customer_id").isNotNull())
         .select("load_id", "customer_id", billed().alias("billed")))
    per_load = l.join(_fuel_cost_by_load(trips, fuel), "load_id", "left")
    per_customer = _profit(per_load, "customer_id")
    # The grand total is a scalar subquery, so no single task sees every customer.
    total = per_customer.select(F.sum("billed")).scalar()
    names = customers.select("customer_id", "customer_name")
    return (per_customer.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "loads", "billed", "fuel_cost", "profit",
                    "margin", ratio(F.col("billed"), total).alias("billed_share")))


def trip_fuel_reconciliation(trips: DataFrame, fuel: DataFrame, tolerance_share: float = 0.25) -> DataFrame:
    """Each completed trip's recorded fuel use against the gallons bought for it, flagging large gaps."""
    t = completed(trips).where(F.col("fuel_gallons_used").isNotNull()).select(
        "trip_id", "truck_id", F.col("fuel_gallons_used").alias("gallons_used"))
    f = fuel_by_trip(fuel).select("trip_id", "fuel_purchases", "fuel_gallons_purchased")
    j = t.join(f, "trip_id", "left")
    bought = F.coalesce(F.col("fuel_gallons_purchased"), F.lit(0.0))
    gap = bought - F.col("gallons_used")
    return j.select("trip_id", "truck_id", "gallons_used", bought.alias("gallons_purchased"),
                    F.coalesce("fuel_purchases", F.lit(0)).cast("bigint").alias("purchases"),
                    gap.alias("gap"),
                    (F.abs(gap) > F.lit(tolerance_share) * F.col("gallons_used")).alias("flagged"))


DOUBLE_SWIPE_SECONDS = 300


SWIPE_KEY = ("fuel_card_number", "gallons", "price_per_gallon")


def flag_double_swipes(fuel: DataFrame) -> DataFrame:
    """Adds _swipe: true for a purchase repeating the same card, gallons and price within 5 minutes.

    The earlier purchase sorting right before it in (purchase_date, id) order is
    the nearest one, so the previous row of each (card, gallons, price) decides.
    Rows are split by purchase day, so a card with a third of all purchases is
    spread over many tasks; rows missing a key part can never match and skip it.
    """
    keyed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SWIPE_KEY]) \
        & F.col("purchase_date").isNotNull()
    candidates = with_previous(fuel.where(keyed), list(SWIPE_KEY), "purchase_date",
                               "fuel_purchase_id", ["purchase_date"], unit="day")
    within = F.col("purchase_date") <= F.timestamp_add(
        "SECOND", F.lit(DOUBLE_SWIPE_SECONDS), F.col("prev_purchase_date"))
    flagged = candidates.select(*fuel.columns, F.coalesce(within, F.lit(False)).alias("_swipe"))
    others = fuel.where(~F.coalesce(keyed, F.lit(False))).withColumn("_swipe", F.lit(False))
    return flagged.unionByName(others)


def fuel_purchase_anomalies(fuel: DataFrame, trucks: DataFrame) -> DataFrame:
    """One row per purchase and reason: over tank, reversal, zero price, cost mismatch, double swipe."""
    tanks = trucks.select("truck_id", "tank_capacity_gallons")
    f = left_join_spread(flag_double_swipes(fuel), tanks, "truck_id", "truck_id", "fuel_purchase_id")
    expected = F.round(F.col("gallons").try_cast(T.DecimalType(24, 6)) * F.col("price_per_gallon"), 3)
    reasons = [
        ("over_tank", F.col("gallons") > F.col("tank_capacity_gallons")),
        ("negative_gallons", F.col("gallons") < 0),
        ("zero_price", F.col("price_per_gallon") == 0),
        ("cost_mismatch", F.col("total_cost") != expected),
        ("double_swipe", F.col("_swipe")),
    ]
    flagged = f.select("fuel_purchase_id", "fuel_card_number", "purchase_date", "gallons",
                       F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                          for n, c in reasons]),
                                lambda x: x.isNotNull()).alias("_reasons"))
    return flagged.select("fuel_purchase_id", F.explode("_reasons").alias("reason"),
                          "fuel_card_number", "purchase_date", "gallons")


# Service order within a truck; a record with an unknown date sorts after the dated ones.
def service_order() -> tuple[Column, Column]:
    return F.asc_nulls_last("maintenance_date"), F.asc("maintenance_id")


def maintenance_intervals(maintenance: DataFrame) -> DataFrame:
    """Days and odometer miles since the truck's previous service, for every record."""
    m = maintenance.where(F.col("truck_id").isNotNull())
    p = with_previous(m, "truck_id", "maintenance_date", "maintenance_id",
                      ["maintenance_date", "odometer_reading"])
    return p.select("maintenance_id", "truck_id", "maintenance_date", "maintenance_type",
                    F.datediff("maintenance_date", "prev_maintenance_date").cast("int")
                    .alias("days_since_previous"),
                    (F.col("odometer_reading") - F.col("prev_odometer_reading")).cast("int")
                    .alias("miles_since_previous"))


def odometer_regressions(maintenance: DataFrame) -> DataFrame:
    """Records whose odometer is below the highest earlier reading of the same truck."""
    m = maintenance.where(F.col("truck_id").isNotNull() & F.col("odometer_reading").isNotNull())
    r = with_previous_max(m, "truck_id", "maintenance_date", "maintenance_id", "odometer_reading")
    return (r.where(F.col("odometer_reading") < F.col("prev_max_odometer_reading"))
            .select("maintenance_id", "truck_id", "maintenance_date", "odometer_reading",
                    F.col("prev_max_odometer_reading").alias("previous_max"),
                    (F.col("prev_max_odometer_reading") - F.col("odometer_reading")).cast("int")
                    .alias("shortfall")))


LATE_AFTER_MINUTES = 15


def facility_detention_monthly(events: DataFrame) -> DataFrame:
    """Per facility and schedule month: events, detention, late events (over 15 minutes) and late share."""
    both = _both("scheduled_datetime", "actual_datetime")
    late = both & (lateness_minutes("scheduled_datetime", "actual_datetime") > LATE_AFTER_MINUTES)
    e = events.where(F.col("facility_id").isNotNull() & F.col("scheduled_datetime").isNotNull())
    return (e.groupBy("facility_id", month_start("scheduled_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("detention_minutes").cast("bigint").alias("total_detention_minutes"),
                 F.avg("detention_minutes").alias("avg_detention_minutes"),
                 F.count_if(late).alias("late_events"), F.count_if(both).alias("_both"))
            .withColumn("late_share", ratio(F.col("late_events"), F.col("_both")))
            .drop("_both"))


def fuel_price_by_state_month(fuel: DataFrame) -> DataFrame:
    """Per state and month: purchases, gallons, cost, volume-weighted price and price range."""
    f = fuel.where((F.col("gallons") > 0) & F.col("total_cost").isNotNull()
                   & (F.col("price_per_gallon") > 0))
    return (f.groupBy("location_state", month_start("purchase_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("gallons").alias("gallons"),
                 _money(F.sum("total_cost")).alias("cost"),
                 F.min("price_per_gallon").alias("min_price"),
                 F.max("price_per_gallon").alias("max_price"))
            .select("location_state", "month", "purchases", "gallons", "cost",
                    ratio(F.col("cost"), F.col("gallons")).alias("avg_price_per_gallon"),
                    "min_price", "max_price"))


def lane_on_time_monthly(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Per lane and schedule month: flagged deliveries, on-time count and rate."""
    d = events.where((F.col("event_type") == "Delivery") & F.col("on_time_flag").isNotNull()
                     & F.col("load_id").isNotNull())
    per = (d.groupBy("load_id", month_start("scheduled_datetime").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"), F.count_if("on_time_flag").alias("ok")))
    j = per.join(loads.where(F.col("route_id").isNotNull()).select("load_id", "route_id"), "load_id")
    return (j.groupBy("route_id", "month")
            .agg(F.sum("n").cast("bigint").alias("deliveries"), F.sum("ok").cast("bigint").alias("on_time"))
            .withColumn("on_time_rate", ratio(F.col("on_time"), F.col("deliveries"))))


def load_status_summary(loads: DataFrame) -> DataFrame:
    """Per load month and status: loads, revenue and share of the month's loads."""
    per = (loads.where(F.col("load_date").isNotNull())
           .groupBy(month_start("load_date").alias("month"), "load_status")
           .agg(F.count(F.lit(1)).alias("loads"), _money(F.sum("revenue")).alias("revenue")))
    # A month has a handful of statuses, so this window holds a few rows per month.
    w = Window.partitionBy("month")
    return per.withColumn("share_of_month", ratio(F.col("loads"), F.sum("loads").over(w)))


def trailer_utilization(trailers: DataFrame, trips: DataFrame) -> DataFrame:
    """Per trailer and dispatch month of its completed trips: trips, miles, hours and utilization."""
    t = completed(trips).where(F.col("trailer_id").isNotNull() & F.col("dispatch_date").isNotNull())
    per = (t.groupBy("trailer_id", month_start("dispatch_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("trips"),
                F.coalesce(F.sum("actual_distance_miles"), F.lit(0)).cast("bigint").alias("miles"),
                F.coalesce(F.sum("actual_duration_hours"), F.lit(0.0)).alias("hours")))
    known = trailers.select("trailer_id", "trailer_type")
    hours_in_month = F.dayofmonth(F.last_day("month")) * 24
    return (per.join(known, "trailer_id")
            .select("trailer_id", "trailer_type", "month", "trips", "miles", "hours",
                    ratio(F.col("hours"), hours_in_month).alias("utilization_rate")))


def customer_volume_trend(loads: DataFrame) -> DataFrame:
    """Per customer and load month: loads and billed revenue, with the change from the month before."""
    l = loads.where(F.col("customer_id").isNotNull() & F.col("load_date").isNotNull())
    per = (l.groupBy("customer_id", month_start("load_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("loads"), _money(F.sum(billed())).alias("billed")))
    prev = per.select("customer_id", F.add_months("month", 1).alias("month"),
                      F.col("loads").alias("_pl"), F.col("billed").alias("_pb"))
    return (per.join(prev, ["customer_id", "month"], "left")
            .select("customer_id", "month", "loads", "billed",
                    (F.col("loads") - F.col("_pl")).alias("loads_change"),
                    _money(F.col("billed") - F.col("_pb")).alias("billed_change")))


def facility_hourly_profile(events: DataFrame) -> DataFrame:
    """Per facility and hour of day of the schedule: deliveries, on-time rate and detention."""
    d = events.where((F.col("event_type") == "Delivery") & F.col("facility_id").isNotNull()
                     & F.col("scheduled_datetime").isNotNull())
    return (d.groupBy("facility_id", F.hour("scheduled_datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count("on_time_flag").alias("flagged"),
                 F.count_if(F.col("on_time_flag")).alias("on_time"),
                 F.avg("detention_minutes").alias("avg_detention_minutes"))
            .withColumn("on_time_rate", ratio(F.col("on_time"), F.col("flagged"))))


# Upper bounds (inclusive) of the years-of-experience bands; the last band is open.
EXPERIENCE_BANDS = (2, 5, 10, 20)


def experience_band(years: Column, bounds=EXPERIENCE_BANDS) -> Column:
    """A label such as '0-2', '3-5' or '21+' for a number of years; NULL stays NULL."""
    out = F.lit(f"{bounds[-1] + 1}+")
    lower = [0] + [b + 1 for b in bounds[:-1]]
    for lo, hi in reversed(list(zip(lower, bounds))):
        out = F.when(years <= hi, F.lit(f"{lo}-{hi}")).otherwise(out)
    return F.when(years.isNotNull(), out)


def driver_tenure_safety(drivers: DataFrame, trips: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per experience band of silver drivers: drivers, miles, incidents per million miles, preventable share."""
    miles = (completed(trips).where(F.col("driver_id").isNotNull()).groupBy("driver_id")
             .agg(F.sum("actual_distance_miles").alias("m")))
    inc = (incidents.where(F.col("driver_id").isNotNull()).groupBy("driver_id")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("preventable_flag")).alias("p"),
                F.count("preventable_flag").alias("f")))
    d = (drivers.select("driver_id", experience_band(F.col("years_experience")).alias("experience_band"))
         .join(miles, "driver_id", "left").join(inc, "driver_id", "left"))
    z = F.lit(0)
    return (d.groupBy("experience_band")
            .agg(F.count(F.lit(1)).alias("drivers"), F.coalesce(F.sum("m"), z).cast("bigint").alias("miles"),
                 F.coalesce(F.sum("n"), z).cast("bigint").alias("incidents"),
                 F.sum("p").alias("_p"), F.sum("f").alias("_f"))
            .select("experience_band", "drivers", "miles", "incidents",
                    ratio(F.col("incidents") * F.lit(1_000_000), F.col("miles")).alias("incidents_per_million_miles"),
                    ratio(F.col("_p"), F.col("_f")).alias("preventable_share")))
