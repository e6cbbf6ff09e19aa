"""Quality suites, integrity checks and reject listings over the extracts as delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import ingest, integrity, quality
from fleetlake.session import lake_root
from fleetlake.sources.extracts import read_extract, read_extracts
from fleetlake.specs import EXTRACT_TABLES, SPECS, TRANSACTION_TABLES
from fleetlake.operators.ingest import full_refresh
from fleetlake.sources.extracts import read_layer


def quality_drivers(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """The nine-rule driver suite; ``compat`` compares text as the source system does."""
    return quality.quality_drivers(read_extract(spark, data_dir, "drivers"), compat)


def quality_customers(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                      compat: bool = False) -> DataFrame:
    """The customer suite as of a date; by default today, as the source system checks it."""
    return quality.quality_customers(read_extract(spark, data_dir, "customers"),
                                     as_of or dt.date.today(), compat)


def quality_facilities(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """The ten-rule facility suite; ``compat`` compares text as the source system does."""
    return quality.quality_facilities(read_extract(spark, data_dir, "facilities"), compat)


# Tables without a suite of their own.
OPERATIONS_TABLES = ("trucks", "trailers", "routes", "loads", "trips", "fuel_purchases", "maintenance_records",
                     "delivery_events", "safety_incidents")


def quality_operations(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Checks by column type on the nine tables without a suite, as of a date (by default today)."""
    return quality.quality_by_column(read_extracts(spark, data_dir, OPERATIONS_TABLES), as_of or dt.date.today())


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {t for rel in integrity.RELATIONSHIPS for t in (rel[0], rel[2])}
    return integrity.referential_integrity(read_extracts(spark, data_dir, sorted(names)))


def negative_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [s.name for s in TRANSACTION_TABLES]
    return integrity.negative_measures(read_extracts(spark, data_dir, names), names)


def amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.amount_consistency(read_extract(spark, data_dir, "fuel_purchases"),
                                        read_extract(spark, data_dir, "maintenance_records"),
                                        read_extract(spark, data_dir, "safety_incidents"))


def duplicate_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.duplicate_dispatches(read_extract(spark, data_dir, "trips"))


def load_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every bad value of every extract row, written to the quarantine table and read back."""
    root = root or lake_root(spark)
    tables = read_extracts(spark, data_dir, [s.name for s in EXTRACT_TABLES])
    target = f"{root}/quarantine/load_rejects"
    full_refresh(ingest.load_rejects(tables), target)
    return read_layer(spark, target)


# Reference SQL (DuckDB) -------------------------------------------------------------------

def _unclean(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '' OR {c} <> trim({c}))"


QUALITY_DRIVERS_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM drivers),
r AS (
  SELECT 'driver_id_not_null' AS "check", 'completeness' AS dimension, count(*) FILTER (WHERE driver_id IS NULL) AS violations FROM drivers
  UNION ALL SELECT 'first_name_clean', 'consistency', count(*) FILTER (WHERE {_unclean('first_name')}) FROM drivers
  UNION ALL SELECT 'last_name_clean', 'consistency', count(*) FILTER (WHERE {_unclean('last_name')}) FROM drivers
  UNION ALL SELECT 'license_number_clean', 'consistency', count(*) FILTER (WHERE {_unclean('license_number')}) FROM drivers
  UNION ALL SELECT 'license_state_clean', 'consistency', count(*) FILTER (WHERE {_unclean('license_state')}) FROM drivers
  UNION ALL SELECT 'hire_before_termination', 'validity', count(*) FILTER (WHERE hire_date IS NULL OR termination_date <= hire_date) FROM drivers
  UNION ALL SELECT 'date_of_birth_not_null', 'completeness', count(*) FILTER (WHERE date_of_birth IS NULL) FROM drivers
  UNION ALL SELECT 'years_experience_not_zero', 'validity', count(*) FILTER (WHERE years_experience = 0) FROM drivers
  UNION ALL SELECT 'driver_id_unique', 'uniqueness', (SELECT count(*) FROM (SELECT driver_id FROM drivers GROUP BY driver_id HAVING count(*) > 1))
)
SELECT "check", dimension, violations::BIGINT AS violations, n::BIGINT AS total_rows, violations = 0 AS passed FROM r, t
"""

QUALITY_CUSTOMERS_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM customers),
r AS (
  SELECT 'customer_id_not_null' AS "check", 'completeness' AS dimension, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
  UNION ALL SELECT 'credit_terms_not_null', 'completeness', count(*) FILTER (WHERE credit_terms_days IS NULL) FROM customers
  UNION ALL SELECT 'revenue_potential_not_null', 'completeness', count(*) FILTER (WHERE annual_revenue_potential IS NULL) FROM customers
  UNION ALL SELECT 'customer_id_unique', 'uniqueness', (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'customer_name_trimmed', 'consistency', count(*) FILTER (WHERE customer_name <> trim(customer_name)) FROM customers
  UNION ALL SELECT 'customer_name_one_id', 'uniqueness', (SELECT count(*) FROM (SELECT customer_name FROM customers WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING count(DISTINCT customer_id) > 1))
  UNION ALL SELECT 'customer_type_clean', 'consistency', count(*) FILTER (WHERE {_unclean('customer_type')}) FROM customers
  UNION ALL SELECT 'primary_freight_type_clean', 'consistency', count(*) FILTER (WHERE {_unclean('primary_freight_type')}) FROM customers
  UNION ALL SELECT 'account_status_clean', 'consistency', count(*) FILTER (WHERE {_unclean('account_status')}) FROM customers
  UNION ALL SELECT 'credit_terms_allowed', 'validity', count(*) FILTER (WHERE credit_terms_days NOT IN (0, 15, 30, 45, 60, 90)) FROM customers
  UNION ALL SELECT 'contract_start_present', 'completeness', count(*) FILTER (WHERE contract_start_date IS NULL OR contract_start_date = DATE '1900-01-01') FROM customers
  UNION ALL SELECT 'contract_start_not_future', 'range', count(*) FILTER (WHERE contract_start_date > current_date) FROM customers
  UNION ALL SELECT 'contract_start_not_before_2000', 'range', count(*) FILTER (WHERE contract_start_date < DATE '2000-01-01') FROM customers
)
SELECT "check", dimension, violations::BIGINT AS violations, n::BIGINT AS total_rows, violations = 0 AS passed FROM r, t
"""

QUALITY_FACILITIES_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM facilities),
r AS (
  SELECT 'facility_id_format' AS "check", 'validity' AS dimension, count(*) FILTER (WHERE facility_id IS NULL OR trim(facility_id) = '' OR length(rtrim(facility_id)) <> 8) AS violations FROM facilities
  UNION ALL SELECT 'facility_name_clean', 'consistency', count(*) FILTER (WHERE {_unclean('facility_name')}) FROM facilities
  UNION ALL SELECT 'city_clean', 'consistency', count(*) FILTER (WHERE {_unclean('city')}) FROM facilities
  UNION ALL SELECT 'facility_type_not_blank', 'completeness', count(*) FILTER (WHERE facility_type IS NULL OR trim(facility_type) = '') FROM facilities
  UNION ALL SELECT 'city_state_valid', 'validity', count(*) FILTER (WHERE {_unclean('city')} OR state IS NULL OR length(rtrim(state)) <> 2) FROM facilities
  UNION ALL SELECT 'latitude_range', 'range', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude) OR latitude NOT BETWEEN -90 AND 90) FROM facilities
  UNION ALL SELECT 'longitude_range', 'range', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude) OR longitude NOT BETWEEN -180 AND 180) FROM facilities
  UNION ALL SELECT 'zero_coordinates', 'validity', count(*) FILTER (WHERE latitude = 0 AND longitude = 0) FROM facilities
  UNION ALL SELECT 'duplicate_coordinates', 'uniqueness', (SELECT count(*) FROM (SELECT 1 FROM facilities GROUP BY latitude, longitude HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_names', 'uniqueness', (SELECT count(*) FROM (SELECT 1 FROM facilities GROUP BY facility_name HAVING count(*) > 1))
)
SELECT "check", dimension, violations::BIGINT AS violations, n::BIGINT AS total_rows, violations = 0 AS passed FROM r, t
"""

REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE c.{col} IS NULL)::BIGINT AS null_keys, "
    f"count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
    f"(SELECT {SPECS[parent].id_column} FROM {parent} WHERE {SPECS[parent].id_column} IS NOT NULL))::BIGINT AS orphan_rows "
    f"FROM {child} c"
    for child, col, parent in integrity.RELATIONSHIPS)


def _negative_sql(name: str) -> str:
    from pyspark.sql import types as T
    spec = SPECS[name]
    parts = [f"SELECT DISTINCT '{name}' AS table_name, {spec.id_column} AS row_id, '{c.name}' AS column_name, "
             f"{c.name}::DOUBLE AS value FROM {name} WHERE {c.name} < 0 AND NOT isnan({c.name}::DOUBLE)"
             for c in spec.columns
             if isinstance(c.dtype, (T.IntegerType, T.DecimalType, T.DoubleType))]
    return "\nUNION\n".join(parts)


NEGATIVE_MEASURES_SQL = "\nUNION\n".join(_negative_sql(s.name) for s in TRANSACTION_TABLES)

AMOUNT_CONSISTENCY_SQL = """
WITH r AS (
  SELECT DISTINCT 'fuel_purchases' AS table_name, fuel_purchase_id AS row_id, total_cost::DECIMAL(18,3) AS stated,
         round(TRY_CAST(gallons AS DECIMAL(24,6)) * price_per_gallon, 3)::DECIMAL(18,3) AS expected
  FROM fuel_purchases WHERE gallons IS NOT NULL AND price_per_gallon IS NOT NULL AND total_cost IS NOT NULL
  UNION
  SELECT DISTINCT 'maintenance_records', maintenance_id, total_cost::DECIMAL(18,3), (labor_cost + parts_cost)::DECIMAL(18,3)
  FROM maintenance_records WHERE labor_cost IS NOT NULL AND parts_cost IS NOT NULL AND total_cost IS NOT NULL
  UNION
  SELECT DISTINCT 'safety_incidents', incident_id, claim_amount::DECIMAL(18,3), (vehicle_damage_cost + cargo_damage_cost)::DECIMAL(18,3)
  FROM safety_incidents WHERE vehicle_damage_cost IS NOT NULL AND cargo_damage_cost IS NOT NULL AND claim_amount IS NOT NULL
)
SELECT table_name, row_id, stated, expected, (stated - expected)::DECIMAL(18,3) AS difference
FROM r WHERE stated <> expected
"""

DUPLICATE_DISPATCHES_SQL = """
SELECT load_id, count(DISTINCT trip_id)::BIGINT AS trips, min(trip_id) AS first_trip_id, max(trip_id) AS last_trip_id,
       min(dispatch_date) AS first_dispatch, max(dispatch_date) AS last_dispatch
FROM trips WHERE load_id IS NOT NULL
GROUP BY load_id HAVING count(DISTINCT trip_id) > 1
"""


def _rejects_sql(name: str) -> str:
    spec = SPECS[name]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, {spec.id_column}::VARCHAR AS row_key, '{c.name}' AS column_name, "
        f"'too_long' AS reason, {c.name} AS bad_value FROM {name} WHERE length({c.name}) > {c.width}"
        for c in spec.text_columns)


LOAD_REJECTS_SQL = "\nUNION ALL\n".join(_rejects_sql(s.name) for s in EXTRACT_TABLES)
