"""Business reports over the cleansed tables of a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import kpi, monthly
from fleetlake.plans.silver import cleansed
from fleetlake.plans.silver_sql import TRIP_MONEY_CTE, with_cleansed


def _c(spark, data_dir, *names):
    return [cleansed(spark, data_dir, n) for n in names]


def fuel_cost_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.fuel_cost_by_route(*_c(spark, data_dir, "trips", "loads", "fuel_purchases"))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return kpi.top_customers(*_c(spark, data_dir, "loads", "customers"), k=k)


def customer_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.customer_service_levels(*_c(spark, data_dir, "delivery_events", "loads"))


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.seasonal_patterns(*_c(spark, data_dir, "loads", "routes"))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.fleet_utilization(*_c(spark, data_dir, "trucks", "trips", "loads"))


def maintenance_cost_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.maintenance_cost_per_mile(*_c(spark, data_dir, "trucks", "trips",
                                             "maintenance_records"))


def mpg_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.mpg_trend(*_c(spark, data_dir, "trips"))


def costliest_incidents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return kpi.costliest_incidents(*_c(spark, data_dir, "safety_incidents"), k=k)


def safety_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.safety_rates(*_c(spark, data_dir, "safety_incidents", "trips"))


def facility_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.facility_delays(*_c(spark, data_dir, "delivery_events"))


def driver_on_time(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return kpi.driver_on_time(*_c(spark, data_dir, "delivery_events", "trips"), k=k)


def driver_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.driver_efficiency(*_c(spark, data_dir, "trips", "loads"))


def route_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.route_profitability(*_c(spark, data_dir, "loads", "trips", "fuel_purchases"))


def truck_age_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.truck_age_maintenance(*_c(spark, data_dir, "maintenance_records", "trucks"))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.driver_scorecard(*_c(spark, data_dir, "drivers", "trips", "loads", "delivery_events",
                                    "safety_incidents"))


def customer_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.customer_profitability(*_c(spark, data_dir, "loads", "trips", "fuel_purchases",
                                          "customers"))


def trip_fuel_reconciliation(spark: SparkSession, data_dir: str, tolerance_share: float = 0.25) -> DataFrame:
    return kpi.trip_fuel_reconciliation(*_c(spark, data_dir, "trips", "fuel_purchases"),
                                        tolerance_share=tolerance_share)


def fuel_purchase_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.fuel_purchase_anomalies(*_c(spark, data_dir, "fuel_purchases", "trucks"))


def maintenance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.maintenance_intervals(*_c(spark, data_dir, "maintenance_records"))


def odometer_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.odometer_regressions(*_c(spark, data_dir, "maintenance_records"))


def facility_detention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.facility_detention_monthly(*_c(spark, data_dir, "delivery_events"))


def fuel_price_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.fuel_price_by_state_month(*_c(spark, data_dir, "fuel_purchases"))


def lane_on_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.lane_on_time_monthly(*_c(spark, data_dir, "delivery_events", "loads"))


def load_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.load_status_summary(*_c(spark, data_dir, "loads"))


# Reference SQL (DuckDB) over the raw extracts; s_<table> are the cleansed rows --------------

_BILLED = "coalesce(revenue, 0) + coalesce(fuel_surcharge, 0) + coalesce(accessorial_charges, 0)"

FUEL_COST_BY_ROUTE_SQL = with_cleansed(["trips", "loads", "fuel_purchases"], f""",
{TRIP_MONEY_CTE},
c AS (SELECT trip_id, sum(total_cost) AS cost FROM s_fuel_purchases WHERE trip_id IS NOT NULL GROUP BY trip_id)
SELECT route_id, count(*)::BIGINT AS trips, coalesce(sum(c.cost), 0)::DECIMAL(18,3) AS total_fuel_cost,
       coalesce(sum(c.cost), 0)::DOUBLE / count(*) AS avg_fuel_cost_per_trip
FROM t_money t LEFT JOIN c USING (trip_id)
WHERE t.trip_status = 'Completed' AND t.route_id IS NOT NULL GROUP BY route_id
""")

TOP_CUSTOMERS_SQL = with_cleansed(["loads", "customers"], """,
per AS (SELECT customer_id, count(*)::BIGINT AS loads, sum(revenue)::DECIMAL(18,3) AS revenue
        FROM s_loads WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT p.customer_id, c.customer_name, p.loads, p.revenue,
       row_number() OVER (ORDER BY p.revenue DESC NULLS LAST, p.customer_id)::INTEGER AS rank_no
FROM per p LEFT JOIN s_customers c USING (customer_id)
ORDER BY rank_no LIMIT 10
""")

CUSTOMER_SERVICE_LEVELS_SQL = with_cleansed(["delivery_events", "loads"], """
SELECT l.customer_id, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE e.event_type = 'Delivery' AND e.on_time_flag IS NOT NULL)::BIGINT AS deliveries,
  count(*) FILTER (WHERE e.event_type = 'Delivery' AND e.on_time_flag)::BIGINT AS on_time,
  (count(*) FILTER (WHERE e.event_type = 'Delivery' AND e.on_time_flag))::DOUBLE
    / nullif(count(*) FILTER (WHERE e.event_type = 'Delivery' AND e.on_time_flag IS NOT NULL), 0) AS on_time_rate,
  avg(e.detention_minutes)::DOUBLE AS avg_detention_minutes
FROM s_delivery_events e JOIN s_loads l ON e.load_id = l.load_id
WHERE l.customer_id IS NOT NULL GROUP BY l.customer_id
""")

SEASONAL_PATTERNS_SQL = with_cleansed(["loads", "routes"], """,
m AS (
  SELECT date_trunc('month', l.load_date)::DATE AS month, count(*)::BIGINT AS loads,
    sum(l.revenue)::DECIMAL(18,3) AS revenue,
    sum(l.revenue) FILTER (WHERE r.typical_distance_miles IS NOT NULL AND l.revenue IS NOT NULL)::DOUBLE
      / nullif(sum(r.typical_distance_miles) FILTER (WHERE l.revenue IS NOT NULL AND r.route_id IS NOT NULL), 0)
      AS revenue_per_route_mile
  FROM s_loads l LEFT JOIN s_routes r ON l.route_id = r.route_id
  WHERE l.load_date IS NOT NULL GROUP BY 1)
SELECT m.month, m.loads, m.revenue, m.revenue_per_route_mile,
  (m.loads - p.loads)::BIGINT AS loads_change, m.revenue_per_route_mile - p.revenue_per_route_mile AS rate_change
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
""")

FLEET_UTILIZATION_SQL = with_cleansed(["trucks", "trips", "loads"], f""",
{TRIP_MONEY_CTE},
a AS (SELECT truck_id, count(*) AS trips, sum(actual_distance_miles) AS miles, sum(revenue) AS revenue,
   sum(actual_distance_miles) FILTER (WHERE actual_distance_miles IS NOT NULL AND fuel_gallons_used IS NOT NULL) AS mm,
   sum(fuel_gallons_used) FILTER (WHERE actual_distance_miles IS NOT NULL AND fuel_gallons_used IS NOT NULL) AS mg,
   sum(idle_time_hours) FILTER (WHERE idle_time_hours IS NOT NULL AND actual_duration_hours IS NOT NULL) AS ii,
   sum(actual_duration_hours) FILTER (WHERE idle_time_hours IS NOT NULL AND actual_duration_hours IS NOT NULL) AS ih
 FROM t_money WHERE trip_status = 'Completed' AND truck_id IS NOT NULL GROUP BY truck_id)
SELECT k.truck_id, coalesce(a.trips, 0)::BIGINT AS trips, coalesce(a.miles, 0)::BIGINT AS miles,
  coalesce(a.revenue, 0)::DECIMAL(18,3) AS revenue, a.mm::DOUBLE / nullif(a.mg, 0) AS mpg,
  a.ii::DOUBLE / nullif(a.ih, 0) AS idle_share
FROM s_trucks k LEFT JOIN a USING (truck_id)
""")

MAINTENANCE_COST_PER_MILE_SQL = with_cleansed(["trucks", "trips", "maintenance_records"], """,
m AS (SELECT truck_id, count(*) AS n, sum(total_cost) AS cost, sum(downtime_hours) AS down
      FROM s_maintenance_records WHERE truck_id IS NOT NULL GROUP BY truck_id),
t AS (SELECT truck_id, sum(actual_distance_miles) AS miles FROM s_trips
      WHERE trip_status = 'Completed' AND truck_id IS NOT NULL GROUP BY truck_id)
SELECT k.truck_id, coalesce(m.n, 0)::BIGINT AS maintenance_events,
  coalesce(m.cost, 0)::DECIMAL(18,3) AS maintenance_cost, coalesce(m.down, 0)::DOUBLE AS downtime_hours,
  coalesce(t.miles, 0)::BIGINT AS miles, coalesce(m.cost, 0)::DOUBLE / nullif(coalesce(t.miles, 0), 0) AS cost_per_mile
FROM s_trucks k LEFT JOIN m USING (truck_id) LEFT JOIN t USING (truck_id)
""")

MPG_TREND_SQL = with_cleansed(["trips"], """,
m AS (SELECT date_trunc('month', dispatch_date)::DATE AS month, sum(actual_distance_miles)::BIGINT AS miles,
        sum(fuel_gallons_used)::DOUBLE AS gallons
      FROM s_trips WHERE trip_status = 'Completed' AND actual_distance_miles IS NOT NULL
        AND fuel_gallons_used > 0 AND dispatch_date IS NOT NULL GROUP BY 1)
SELECT a.month, a.miles, a.gallons, a.miles / a.gallons AS mpg,
  (SELECT sum(b.miles)::DOUBLE / sum(b.gallons) FROM m b
   WHERE b.month BETWEEN (a.month - INTERVAL 2 MONTH)::DATE AND a.month) AS mpg_3m
FROM m a
""")

COSTLIEST_INCIDENTS_SQL = with_cleansed(["safety_incidents"], """,
d AS (SELECT incident_id, trip_id, driver_id, incident_type, incident_date,
        (coalesce(vehicle_damage_cost, 0) + coalesce(cargo_damage_cost, 0))::DECIMAL(18,3) AS damage
      FROM s_safety_incidents)
SELECT *, row_number() OVER (ORDER BY damage DESC, incident_id)::INTEGER AS rank_no FROM d
ORDER BY rank_no LIMIT 10
""")

SAFETY_RATES_SQL = with_cleansed(["safety_incidents", "trips"], """,
i AS (SELECT driver_id, count(*) AS incidents, count(*) FILTER (WHERE preventable_flag) AS preventable,
        count(preventable_flag) AS flagged FROM s_safety_incidents WHERE driver_id IS NOT NULL GROUP BY driver_id),
t AS (SELECT driver_id, sum(actual_distance_miles) AS miles FROM s_trips
      WHERE trip_status = 'Completed' AND driver_id IS NOT NULL GROUP BY driver_id)
SELECT coalesce(i.driver_id, t.driver_id) AS driver_id, coalesce(i.incidents, 0)::BIGINT AS incidents,
  coalesce(t.miles, 0)::BIGINT AS miles,
  coalesce(i.incidents, 0) * 1000000.0 / nullif(coalesce(t.miles, 0), 0) AS incidents_per_million_miles,
  coalesce(i.preventable, 0)::BIGINT AS preventable, i.preventable::DOUBLE / nullif(i.flagged, 0) AS preventable_share
FROM i FULL JOIN t ON i.driver_id = t.driver_id
""")

FACILITY_DELAYS_SQL = with_cleansed(["delivery_events"], """
SELECT facility_id, count(*)::BIGINT AS events, avg(detention_minutes)::DOUBLE AS avg_detention_minutes,
  max(detention_minutes)::INTEGER AS max_detention_minutes,
  avg(CASE WHEN actual_datetime IS NOT NULL AND scheduled_datetime IS NOT NULL
      THEN greatest(epoch_us(actual_datetime) - epoch_us(scheduled_datetime), 0) / 60000000.0 END) AS avg_lateness_minutes
FROM s_delivery_events WHERE facility_id IS NOT NULL GROUP BY facility_id
""")

_DRIVER_DELIVERIES = """
dd AS (SELECT t.driver_id, count(*) AS deliveries, count(*) FILTER (WHERE e.on_time_flag) AS on_time
       FROM s_delivery_events e JOIN s_trips t ON e.trip_id = t.trip_id
       WHERE e.event_type = 'Delivery' AND e.on_time_flag IS NOT NULL AND t.driver_id IS NOT NULL
       GROUP BY t.driver_id)"""

DRIVER_ON_TIME_SQL = with_cleansed(["delivery_events", "trips"], f""",
{_DRIVER_DELIVERIES}
SELECT driver_id, deliveries::BIGINT AS deliveries, on_time::BIGINT AS on_time, on_time::DOUBLE / deliveries AS on_time_rate,
  row_number() OVER (ORDER BY on_time::DOUBLE / deliveries DESC, driver_id)::INTEGER AS rank_no
FROM dd ORDER BY rank_no LIMIT 10
""")

_DRIVER_TRIPS = """
dt AS (SELECT driver_id, count(*) AS trips, sum(actual_distance_miles) AS miles, sum(fuel_gallons_used) AS gallons,
   sum(revenue) AS revenue,
   sum(actual_distance_miles) FILTER (WHERE actual_distance_miles IS NOT NULL AND fuel_gallons_used IS NOT NULL) AS mm,
   sum(fuel_gallons_used) FILTER (WHERE actual_distance_miles IS NOT NULL AND fuel_gallons_used IS NOT NULL) AS mg,
   sum(revenue) FILTER (WHERE revenue IS NOT NULL AND actual_distance_miles IS NOT NULL) AS rr,
   sum(actual_distance_miles) FILTER (WHERE revenue IS NOT NULL AND actual_distance_miles IS NOT NULL) AS rm
 FROM t_money WHERE trip_status = 'Completed' AND driver_id IS NOT NULL GROUP BY driver_id)"""

DRIVER_EFFICIENCY_SQL = with_cleansed(["trips", "loads"], f""",
{TRIP_MONEY_CTE}, {_DRIVER_TRIPS}
SELECT driver_id, trips::BIGINT AS trips, miles::BIGINT AS miles, gallons::DOUBLE AS gallons,
  mm::DOUBLE / nullif(mg, 0) AS mpg, revenue::DECIMAL(18,3) AS revenue, rr::DOUBLE / nullif(rm, 0) AS revenue_per_mile
FROM dt
""")

_LOAD_FUEL = """
lf AS (SELECT t.load_id, sum(f.total_cost) AS fuel_cost FROM s_trips t
       JOIN s_fuel_purchases f ON f.trip_id = t.trip_id WHERE t.load_id IS NOT NULL GROUP BY t.load_id)"""

ROUTE_PROFITABILITY_SQL = with_cleansed(["loads", "trips", "fuel_purchases"], f""",
{_LOAD_FUEL},
r AS (SELECT l.route_id, count(*)::BIGINT AS loads, sum({_BILLED})::DECIMAL(18,3) AS billed,
        coalesce(sum(lf.fuel_cost), 0)::DECIMAL(18,3) AS fuel_cost
      FROM s_loads l LEFT JOIN lf USING (load_id)
      WHERE l.load_status = 'Delivered' AND l.route_id IS NOT NULL GROUP BY l.route_id)
SELECT route_id, loads, billed, fuel_cost, (billed - fuel_cost)::DECIMAL(18,3) AS profit,
  (billed - fuel_cost)::DOUBLE / nullif(billed, 0) AS margin,
  rank() OVER (ORDER BY billed - fuel_cost DESC)::INTEGER AS profit_rank
FROM r
""")

TRUCK_AGE_MAINTENANCE_SQL = with_cleansed(["maintenance_records", "trucks"], """
SELECT (year(m.maintenance_date) - k.model_year)::INTEGER AS age_years, count(DISTINCT m.truck_id)::BIGINT AS serviced_trucks,
  count(*)::BIGINT AS maintenance_events, sum(m.total_cost)::DECIMAL(18,3) AS total_cost,
  sum(m.total_cost)::DOUBLE / count(DISTINCT m.truck_id) AS cost_per_truck
FROM s_maintenance_records m JOIN s_trucks k ON m.truck_id = k.truck_id
WHERE k.model_year IS NOT NULL AND m.maintenance_date IS NOT NULL GROUP BY 1
""")

DRIVER_SCORECARD_SQL = with_cleansed(["drivers", "trips", "loads", "delivery_events", "safety_incidents"], f""",
{TRIP_MONEY_CTE}, {_DRIVER_TRIPS}, {_DRIVER_DELIVERIES},
inc AS (SELECT driver_id, count(*) AS incidents FROM s_safety_incidents WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT d.driver_id, d.employment_status, coalesce(dt.trips, 0)::BIGINT AS trips, coalesce(dt.miles, 0)::BIGINT AS miles,
  dt.mm::DOUBLE / nullif(dt.mg, 0) AS mpg, dt.rr::DOUBLE / nullif(dt.rm, 0) AS revenue_per_mile,
  coalesce(dd.deliveries, 0)::BIGINT AS deliveries, dd.on_time::DOUBLE / nullif(dd.deliveries, 0) AS on_time_rate,
  coalesce(inc.incidents, 0)::BIGINT AS incidents,
  coalesce(inc.incidents, 0) * 1000000.0 / nullif(coalesce(dt.miles, 0), 0) AS incidents_per_million_miles
FROM s_drivers d LEFT JOIN dt USING (driver_id) LEFT JOIN dd USING (driver_id) LEFT JOIN inc USING (driver_id)
""")

CUSTOMER_PROFITABILITY_SQL = with_cleansed(["loads", "trips", "fuel_purchases", "customers"], f""",
{_LOAD_FUEL},
r AS (SELECT l.customer_id, count(*)::BIGINT AS loads, sum({_BILLED})::DECIMAL(18,3) AS billed,
        coalesce(sum(lf.fuel_cost), 0)::DECIMAL(18,3) AS fuel_cost
      FROM s_loads l LEFT JOIN lf USING (load_id)
      WHERE l.load_status = 'Delivered' AND l.customer_id IS NOT NULL GROUP BY l.customer_id)
SELECT r.customer_id, c.customer_name, r.loads, r.billed, r.fuel_cost, (r.billed - r.fuel_cost)::DECIMAL(18,3) AS profit,
  (r.billed - r.fuel_cost)::DOUBLE / nullif(r.billed, 0) AS margin,
  r.billed::DOUBLE / nullif((SELECT sum(billed) FROM r), 0) AS billed_share
FROM r LEFT JOIN s_customers c USING (customer_id)
""")

TRIP_FUEL_RECONCILIATION_SQL = with_cleansed(["trips", "fuel_purchases"], """,
f AS (SELECT trip_id, count(*) AS n, sum(gallons) AS g FROM s_fuel_purchases WHERE trip_id IS NOT NULL GROUP BY trip_id)
SELECT t.trip_id, t.truck_id, t.fuel_gallons_used AS gallons_used, coalesce(f.g, 0)::DOUBLE AS gallons_purchased,
  coalesce(f.n, 0)::BIGINT AS purchases, coalesce(f.g, 0) - t.fuel_gallons_used AS gap,
  abs(coalesce(f.g, 0) - t.fuel_gallons_used) > 0.25 * t.fuel_gallons_used AS flagged
FROM s_trips t LEFT JOIN f USING (trip_id)
WHERE t.trip_status = 'Completed' AND t.fuel_gallons_used IS NOT NULL
""")

FUEL_PURCHASE_ANOMALIES_SQL = with_cleansed(["fuel_purchases", "trucks"], """,
f AS (SELECT p.*, k.tank_capacity_gallons,
  EXISTS (SELECT 1 FROM s_fuel_purchases o WHERE o.fuel_card_number = p.fuel_card_number
          AND o.gallons = p.gallons AND o.price_per_gallon = p.price_per_gallon
          AND ((o.purchase_date < p.purchase_date AND o.purchase_date >= p.purchase_date - INTERVAL 5 MINUTE)
               OR (o.purchase_date = p.purchase_date AND o.fuel_purchase_id < p.fuel_purchase_id))) AS swipe
  FROM s_fuel_purchases p LEFT JOIN s_trucks k ON p.truck_id = k.truck_id),
r AS (
  SELECT fuel_purchase_id, 'over_tank' AS reason, fuel_card_number, purchase_date, gallons FROM f WHERE gallons > tank_capacity_gallons
  UNION ALL SELECT fuel_purchase_id, 'negative_gallons', fuel_card_number, purchase_date, gallons FROM f WHERE gallons < 0
  UNION ALL SELECT fuel_purchase_id, 'zero_price', fuel_card_number, purchase_date, gallons FROM f WHERE price_per_gallon = 0
  UNION ALL SELECT fuel_purchase_id, 'cost_mismatch', fuel_card_number, purchase_date, gallons FROM f
    WHERE total_cost <> round(TRY_CAST(gallons AS DECIMAL(24,6)) * price_per_gallon, 3)
  UNION ALL SELECT fuel_purchase_id, 'double_swipe', fuel_card_number, purchase_date, gallons FROM f WHERE swipe)
SELECT * FROM r
""")

MAINTENANCE_INTERVALS_SQL = with_cleansed(["maintenance_records"], """
SELECT maintenance_id, truck_id, maintenance_date, maintenance_type,
  (maintenance_date - lag(maintenance_date) OVER w)::INTEGER AS days_since_previous,
  (odometer_reading - lag(odometer_reading) OVER w)::INTEGER AS miles_since_previous
FROM s_maintenance_records WHERE truck_id IS NOT NULL
WINDOW w AS (PARTITION BY truck_id ORDER BY maintenance_date NULLS LAST, maintenance_id)
""")

ODOMETER_REGRESSIONS_SQL = with_cleansed(["maintenance_records"], """,
r AS (SELECT maintenance_id, truck_id, maintenance_date, odometer_reading,
        max(odometer_reading) OVER (PARTITION BY truck_id ORDER BY maintenance_date NULLS LAST, maintenance_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
      FROM s_maintenance_records WHERE truck_id IS NOT NULL AND odometer_reading IS NOT NULL)
SELECT *, (previous_max - odometer_reading)::INTEGER AS shortfall FROM r WHERE odometer_reading < previous_max
""")

FACILITY_DETENTION_MONTHLY_SQL = with_cleansed(["delivery_events"], """
SELECT facility_id, date_trunc('month', scheduled_datetime)::DATE AS month, count(*)::BIGINT AS events,
  sum(detention_minutes)::BIGINT AS total_detention_minutes, avg(detention_minutes)::DOUBLE AS avg_detention_minutes,
  count(*) FILTER (WHERE actual_datetime IS NOT NULL
                   AND epoch_us(actual_datetime) - epoch_us(scheduled_datetime) > 15 * 60000000)::BIGINT AS late_events,
  (count(*) FILTER (WHERE actual_datetime IS NOT NULL
                   AND epoch_us(actual_datetime) - epoch_us(scheduled_datetime) > 15 * 60000000))::DOUBLE
   / nullif(count(*) FILTER (WHERE actual_datetime IS NOT NULL), 0) AS late_share
FROM s_delivery_events WHERE facility_id IS NOT NULL AND scheduled_datetime IS NOT NULL GROUP BY 1, 2
""")

FUEL_PRICE_BY_STATE_MONTH_SQL = with_cleansed(["fuel_purchases"], """
SELECT location_state, date_trunc('month', purchase_date)::DATE AS month, count(*)::BIGINT AS purchases,
  sum(gallons)::DOUBLE AS gallons, sum(total_cost)::DECIMAL(18,3) AS cost,
  sum(total_cost)::DOUBLE / sum(gallons) AS avg_price_per_gallon,
  min(price_per_gallon) AS min_price, max(price_per_gallon) AS max_price
FROM s_fuel_purchases WHERE gallons > 0 AND total_cost IS NOT NULL AND price_per_gallon > 0 GROUP BY 1, 2
""")

LANE_ON_TIME_MONTHLY_SQL = with_cleansed(["delivery_events", "loads"], """
SELECT l.route_id, date_trunc('month', e.scheduled_datetime)::DATE AS month, count(*)::BIGINT AS deliveries,
  count(*) FILTER (WHERE e.on_time_flag)::BIGINT AS on_time,
  (count(*) FILTER (WHERE e.on_time_flag))::DOUBLE / count(*) AS on_time_rate
FROM s_delivery_events e JOIN s_loads l ON e.load_id = l.load_id
WHERE e.event_type = 'Delivery' AND e.on_time_flag IS NOT NULL AND l.route_id IS NOT NULL GROUP BY 1, 2
""")

LOAD_STATUS_SUMMARY_SQL = with_cleansed(["loads"], """,
g AS (SELECT date_trunc('month', load_date)::DATE AS month, load_status, count(*)::BIGINT AS loads,
        sum(revenue)::DECIMAL(18,3) AS revenue FROM s_loads WHERE load_date IS NOT NULL GROUP BY 1, 2)
SELECT month, load_status, loads, revenue, loads::DOUBLE / sum(loads) OVER (PARTITION BY month) AS share_of_month FROM g
""")


def trailer_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.trailer_utilization(*_c(spark, data_dir, "trailers", "trips"))


def customer_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.customer_volume_trend(*_c(spark, data_dir, "loads"))


def facility_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.facility_hourly_profile(*_c(spark, data_dir, "delivery_events"))


TRAILER_UTILIZATION_SQL = with_cleansed(["trailers", "trips"], """
SELECT t.trailer_id, k.trailer_type, date_trunc('month', t.dispatch_date)::DATE AS month, count(*)::BIGINT AS trips,
  coalesce(sum(t.actual_distance_miles), 0)::BIGINT AS miles, coalesce(sum(t.actual_duration_hours), 0)::DOUBLE AS hours,
  coalesce(sum(t.actual_duration_hours), 0) / (24.0 * day(last_day(date_trunc('month', t.dispatch_date)::DATE))) AS utilization_rate
FROM s_trips t JOIN s_trailers k ON t.trailer_id = k.trailer_id
WHERE t.trip_status = 'Completed' AND t.dispatch_date IS NOT NULL GROUP BY 1, 2, 3
""")

CUSTOMER_VOLUME_TREND_SQL = with_cleansed(["loads"], f""",
m AS (SELECT customer_id, date_trunc('month', load_date)::DATE AS month, count(*)::BIGINT AS loads,
        sum({_BILLED})::DECIMAL(18,3) AS billed
      FROM s_loads WHERE customer_id IS NOT NULL AND load_date IS NOT NULL GROUP BY 1, 2)
SELECT m.customer_id, m.month, m.loads, m.billed, (m.loads - p.loads)::BIGINT AS loads_change,
  (m.billed - p.billed)::DECIMAL(18,3) AS billed_change
FROM m LEFT JOIN m p ON p.customer_id = m.customer_id AND p.month = (m.month - INTERVAL 1 MONTH)::DATE
""")

FACILITY_HOURLY_PROFILE_SQL = with_cleansed(["delivery_events"], """
SELECT facility_id, hour(scheduled_datetime)::INTEGER AS hour_of_day, count(*)::BIGINT AS deliveries,
  count(on_time_flag)::BIGINT AS flagged, count(*) FILTER (WHERE on_time_flag)::BIGINT AS on_time,
  avg(detention_minutes)::DOUBLE AS avg_detention_minutes,
  (count(*) FILTER (WHERE on_time_flag))::DOUBLE / nullif(count(on_time_flag), 0) AS on_time_rate
FROM s_delivery_events WHERE event_type = 'Delivery' AND facility_id IS NOT NULL AND scheduled_datetime IS NOT NULL
GROUP BY 1, 2
""")


def driver_tenure_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.driver_tenure_safety(*_c(spark, data_dir, "drivers", "trips", "safety_incidents"))


DRIVER_TENURE_SAFETY_SQL = with_cleansed(["drivers", "trips", "safety_incidents"], """,
m AS (SELECT driver_id, sum(actual_distance_miles) AS m FROM s_trips
      WHERE trip_status = 'Completed' AND driver_id IS NOT NULL GROUP BY driver_id),
i AS (SELECT driver_id, count(*) AS n, count(*) FILTER (WHERE preventable_flag) AS p, count(preventable_flag) AS f
      FROM s_safety_incidents WHERE driver_id IS NOT NULL GROUP BY driver_id),
d AS (SELECT d.driver_id,
        CASE WHEN d.years_experience IS NULL THEN NULL WHEN d.years_experience <= 2 THEN '0-2'
             WHEN d.years_experience <= 5 THEN '3-5' WHEN d.years_experience <= 10 THEN '6-10'
             WHEN d.years_experience <= 20 THEN '11-20' ELSE '21+' END AS experience_band, m.m, i.n, i.p, i.f
      FROM s_drivers d LEFT JOIN m USING (driver_id) LEFT JOIN i USING (driver_id))
SELECT experience_band, count(*)::BIGINT AS drivers, coalesce(sum(m), 0)::BIGINT AS miles,
  coalesce(sum(n), 0)::BIGINT AS incidents,
  coalesce(sum(n), 0) * 1000000.0 / nullif(coalesce(sum(m), 0), 0) AS incidents_per_million_miles,
  sum(p)::DOUBLE / nullif(sum(f), 0) AS preventable_share
FROM d GROUP BY experience_band
""")


def lane_rate_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.lane_rate_benchmark(*_c(spark, data_dir, "loads", "routes"))


def detention_by_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.detention_by_customer_month(*_c(spark, data_dir, "delivery_events", "loads"))


def driver_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.driver_turnover(*_c(spark, data_dir, "drivers"))


LANE_RATE_BENCHMARK_SQL = with_cleansed(["loads", "routes"], """,
m AS (SELECT l.route_id, date_trunc('month', load_date)::DATE AS month, count(*)::BIGINT AS loads,
        sum(revenue)::DECIMAL(18,3) AS revenue,
        sum(revenue)::DOUBLE / nullif(sum(typical_distance_miles) FILTER (WHERE revenue IS NOT NULL), 0) AS revenue_per_mile,
        sum(fuel_surcharge)::DOUBLE / nullif(sum(typical_distance_miles) FILTER (WHERE fuel_surcharge IS NOT NULL), 0)
          AS surcharge_per_mile,
        any_value(base_rate_per_mile) AS base_rate_per_mile, any_value(fuel_surcharge_rate) AS fuel_surcharge_rate
      FROM s_loads l JOIN s_routes r ON l.route_id = r.route_id
      WHERE load_status = 'Delivered' AND load_date IS NOT NULL GROUP BY 1, 2)
SELECT *, revenue_per_mile / nullif(base_rate_per_mile, 0)::DOUBLE AS rate_to_base,
  surcharge_per_mile / nullif(fuel_surcharge_rate, 0)::DOUBLE AS surcharge_to_rate FROM m
""")

DETENTION_BY_CUSTOMER_MONTH_SQL = with_cleansed(["delivery_events", "loads"], """
SELECT customer_id, date_trunc('month', scheduled_datetime)::DATE AS month,
  count(*) FILTER (WHERE event_type = 'Pickup')::BIGINT AS pickups,
  count(*) FILTER (WHERE event_type = 'Delivery')::BIGINT AS deliveries,
  coalesce(sum(detention_minutes) FILTER (WHERE event_type = 'Pickup'), 0) / 60.0::DOUBLE AS pickup_detention_hours,
  coalesce(sum(detention_minutes) FILTER (WHERE event_type = 'Delivery'), 0) / 60.0::DOUBLE AS delivery_detention_hours,
  coalesce(sum(detention_minutes), 0) / 60.0::DOUBLE AS detention_hours
FROM s_delivery_events e JOIN s_loads l ON e.load_id = l.load_id
WHERE event_type IN ('Pickup', 'Delivery') AND scheduled_datetime IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1, 2
""")

DRIVER_TURNOVER_SQL = with_cleansed(["drivers"], """,
days AS (SELECT hire_date AS d FROM s_drivers UNION ALL SELECT termination_date FROM s_drivers),
months AS (SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH))::DATE
             AS month FROM days)
SELECT month, count(*) FILTER (WHERE date_trunc('month', hire_date) = month)::BIGINT AS hires,
  count(*) FILTER (WHERE date_trunc('month', termination_date) = month)::BIGINT AS terminations,
  count(*) FILTER (WHERE active)::BIGINT AS active_drivers,
  avg(last_day(month) - hire_date) FILTER (WHERE active) AS avg_tenure_days
FROM (SELECT *, hire_date <= last_day(month) AND hire_date < coalesce(termination_date, DATE '9999-12-31')
        AND coalesce(termination_date > last_day(month), true) AS active FROM months CROSS JOIN s_drivers)
GROUP BY month
""")
