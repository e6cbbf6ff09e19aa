"""Dispatch jobs over the cleansed tables of a folder of extracts, with reference SQL beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.numeric import month_start
from fleetlake.operators import assignment, dispatch
from fleetlake.operators.ingest import full_refresh
from fleetlake.plans import network
from fleetlake.plans.silver import cleansed_tables
from fleetlake.plans.silver_sql import with_cleansed
from fleetlake.session import lake_root
from fleetlake.sources.extracts import MONTH_PARTITION, read_extract, read_layer


def double_booked_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.double_booked_resources(*cleansed_tables(spark, data_dir, "trips", "delivery_events"))


def load_lifecycle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The load fact, written whole and laid out by load month."""
    fact = dispatch.load_lifecycle(*cleansed_tables(spark, data_dir, "loads", "trips", "delivery_events", "routes"))
    target = f"{root or lake_root(spark)}/gold/load_lifecycle"
    full_refresh(fact.withColumn(MONTH_PARTITION, month_start("load_date")), target, [MONTH_PARTITION])
    return read_layer(spark, target)


def truck_empty_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.truck_empty_miles(*cleansed_tables(spark, data_dir, "trips", "loads"),
                                      read_extract(spark, data_dir, "routes"))


def dispatch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment.dispatch_plan(*cleansed_tables(spark, data_dir, "loads", "trips", "trucks"),
                                    read_extract(spark, data_dir, "routes"))


# Reference SQL (DuckDB) ---------------------------------------------------------------------

DOUBLE_BOOKED_RESOURCES_SQL = with_cleansed(["trips", "delivery_events"], """,
span AS (SELECT trip_id, min(actual_datetime) FILTER (WHERE event_type = 'Pickup') AS s,
           max(actual_datetime) FILTER (WHERE event_type = 'Delivery') AS e
         FROM s_delivery_events GROUP BY trip_id),
used AS (SELECT t.trip_id, s, e, unnest(['driver', 'truck', 'trailer']) AS resource,
           unnest([driver_id, truck_id, trailer_id]) AS resource_id
         FROM s_trips t JOIN span USING (trip_id) WHERE e > s)
SELECT a.resource, a.resource_id, a.trip_id, b.trip_id AS other_trip_id, greatest(a.s, b.s) AS overlap_start,
  least(a.e, b.e) AS overlap_end,
  date_diff('microsecond', greatest(a.s, b.s), least(a.e, b.e)) / 60000000.0 AS overlap_minutes
FROM used a JOIN used b ON a.resource = b.resource AND a.resource_id = b.resource_id AND a.trip_id < b.trip_id
WHERE greatest(a.s, b.s) < least(a.e, b.e)
""")

LOAD_LIFECYCLE_SQL = with_cleansed(["loads", "trips", "delivery_events", "routes"], """,
f AS (SELECT l.load_id, l.load_date, l.load_status, r.typical_transit_days,
        (SELECT min(dispatch_date) FROM s_trips t WHERE t.load_id = l.load_id) AS dispatched_on,
        (SELECT min(actual_datetime) FROM s_delivery_events e WHERE e.load_id = l.load_id AND event_type = 'Pickup')
          AS picked_up_at,
        (SELECT max(actual_datetime) FROM s_delivery_events e WHERE e.load_id = l.load_id AND event_type = 'Delivery')
          AS delivered_at
      FROM s_loads l LEFT JOIN s_routes r ON l.route_id = r.route_id),
h AS (SELECT *, date_diff('microsecond', picked_up_at, delivered_at) / 3600000000.0 AS transit_hours FROM f)
SELECT load_id, load_date, load_status, dispatched_on, picked_up_at, delivered_at,
  CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN picked_up_at IS NOT NULL THEN 'picked_up'
       WHEN dispatched_on IS NOT NULL THEN 'dispatched' ELSE 'booked' END AS stage,
  (dispatched_on - load_date)::INTEGER AS days_to_dispatch, transit_hours, typical_transit_days,
  transit_hours > 24 * typical_transit_days AS over_typical
FROM h
""")

TRUCK_EMPTY_MILES_SQL = with_cleansed(["trips", "loads"], f""",
lanes AS ({network.LANE_NETWORK_DISTANCES_SQL}),
run AS (SELECT t.truck_id, t.actual_distance_miles AS loaded, r.origin_city AS oc, r.origin_state AS os,
          lag(r.destination_city) OVER w AS fc, lag(r.destination_state) OVER w AS fs, row_number() OVER w AS n
        FROM s_trips t LEFT JOIN s_loads l ON t.load_id = l.load_id LEFT JOIN routes r ON l.route_id = r.route_id
        WHERE t.trip_status = 'Completed' AND t.truck_id IS NOT NULL AND t.dispatch_date IS NOT NULL
        WINDOW w AS (PARTITION BY t.truck_id ORDER BY t.dispatch_date, t.trip_id)),
m AS (SELECT run.*, CASE WHEN fc = oc AND fs = os THEN 0 ELSE miles END AS empty
      FROM run LEFT JOIN lanes ON fc = origin_city AND fs = origin_state AND oc = destination_city AND os = destination_state)
SELECT truck_id, count(*)::BIGINT AS trips, (count(*) - 1)::BIGINT AS moves,
  count(*) FILTER (WHERE n > 1 AND empty IS NULL)::BIGINT AS unknown_moves,
  coalesce(sum(empty), 0)::BIGINT AS empty_miles, coalesce(sum(loaded), 0)::BIGINT AS loaded_miles,
  coalesce(sum(empty), 0)::DOUBLE / nullif(coalesce(sum(empty), 0) + coalesce(sum(loaded), 0), 0) AS empty_share
FROM m GROUP BY truck_id
""")
