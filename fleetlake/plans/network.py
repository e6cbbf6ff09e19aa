"""Approximate profiles and graph questions over the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import approx, graph, similarity
from fleetlake.plans.silver import cleansed
from fleetlake.plans.silver_sql import with_cleansed
from fleetlake.sources.extracts import read_extract


def approx_detention_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.detention_quantiles(cleansed(spark, data_dir, "delivery_events"))


def approx_distinct_drivers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_drivers_by_state(cleansed(spark, data_dir, "fuel_purchases"))


def approx_busiest_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.busiest_facilities(cleansed(spark, data_dir, "delivery_events"))


def customer_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.customer_entities(read_extract(spark, data_dir, "customers"))


def similar_customer_names(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    return similarity.similar_customer_names(read_extract(spark, data_dir, "customers"), max_edits)


def lane_network_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.shortest_lanes(read_extract(spark, data_dir, "routes"))


# Reference SQL (DuckDB) ---------------------------------------------------------------------

APPROX_BUSIEST_FACILITIES_SQL = with_cleansed(["delivery_events"], """,
c AS (SELECT facility_id, count(*)::BIGINT AS events_estimate FROM s_delivery_events
      WHERE facility_id IS NOT NULL GROUP BY facility_id)
SELECT * FROM c WHERE events_estimate >= 0.01 * (SELECT sum(events_estimate) FROM c)
""")

LANE_NETWORK_DISTANCES_SQL = """
WITH RECURSIVE legs AS (
  SELECT origin_city AS oc, origin_state AS os, destination_city AS dc, destination_state AS ds,
         typical_distance_miles::BIGINT AS miles
  FROM routes WHERE origin_city IS NOT NULL AND origin_state IS NOT NULL AND destination_city IS NOT NULL
    AND destination_state IS NOT NULL AND typical_distance_miles IS NOT NULL
    AND NOT (origin_city = destination_city AND origin_state = destination_state)),
p(oc, os, dc, ds, miles, legs) USING KEY (oc, os, dc, ds) AS (
  SELECT oc, os, dc, ds, min(miles), 1 FROM legs GROUP BY ALL
  UNION
  SELECT oc, os, dc, ds, miles, legs FROM (
    SELECT p.oc, p.os, l.dc, l.ds, p.miles + l.miles AS miles, p.legs + 1 AS legs,
           row_number() OVER (PARTITION BY p.oc, p.os, l.dc, l.ds ORDER BY p.miles + l.miles, p.legs + 1) AS rn
    FROM p JOIN legs l ON p.dc = l.oc AND p.ds = l.os
    LEFT JOIN recurring.p q ON q.oc = p.oc AND q.os = p.os AND q.dc = l.dc AND q.ds = l.ds
    WHERE NOT (p.oc = l.dc AND p.os = l.ds)
      AND (q.miles IS NULL OR p.miles + l.miles < q.miles OR (p.miles + l.miles = q.miles AND p.legs + 1 < q.legs)))
  WHERE rn = 1)
SELECT oc AS origin_city, os AS origin_state, dc AS destination_city, ds AS destination_state, miles, legs::INTEGER AS legs FROM p
"""
