"""Exploration and profiling of the extracts as delivered, before promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import profile
from fleetlake.sources.extracts import read_extract, read_extracts
from fleetlake.specs import EXTRACT_TABLES, SPECS

EXTRACT_NAMES = tuple(s.name for s in EXTRACT_TABLES)

# Categorical columns whose stored spellings are profiled before standardizing.
CATEGORICAL_COLUMNS = {
    "drivers": ("employment_status", "license_state", "cdl_class", "home_terminal"),
    "customers": ("customer_type", "primary_freight_type", "account_status"),
    "facilities": ("facility_type",),
    "trucks": ("make", "fuel_type", "status"),
    "trailers": ("trailer_type", "status"),
    "loads": ("load_type", "load_status", "booking_type"),
    "trips": ("trip_status",),
    "delivery_events": ("event_type", "on_time_flag"),
    "maintenance_records": ("maintenance_type",),
    "safety_incidents": ("incident_type", "at_fault_flag", "injury_flag", "preventable_flag"),
}

# Identifier and code columns whose lengths expose mixed formats.
CODE_COLUMNS = {
    "drivers": ("driver_id", "license_number", "license_state"),
    "customers": ("customer_id",),
    "facilities": ("facility_id", "state"),
    "routes": ("route_id",),
    "trucks": ("truck_id", "vin"),
    "trailers": ("trailer_id", "vin"),
    "loads": ("load_id",),
    "trips": ("trip_id",),
    "fuel_purchases": ("fuel_purchase_id", "fuel_card_number"),
    "maintenance_records": ("maintenance_id",),
    "delivery_events": ("event_id",),
    "safety_incidents": ("incident_id",),
}

ROSTER_COLUMNS = ("driver_id", "first_name", "last_name", "license_number", "license_state",
                  "employment_status")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_row_counts(read_extracts(spark, data_dir, EXTRACT_NAMES))


def table_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n trips by trip_id; repeated rows take separate places."""
    return profile.preview(read_extract(spark, data_dir, "trips"), n, ["trip_id"])


def driver_roster_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.project_columns(read_extract(spark, data_dir, "drivers"), ROSTER_COLUMNS)


def column_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_min_max(read_extracts(spark, data_dir, EXTRACT_NAMES))


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_domains(read_extracts(spark, data_dir, CATEGORICAL_COLUMNS),
                                  CATEGORICAL_COLUMNS)


def text_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.text_length_profile(read_extracts(spark, data_dir, CODE_COLUMNS), CODE_COLUMNS)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = {name: SPECS[name].id_column for name in EXTRACT_NAMES}
    return profile.duplicate_key_report(read_extracts(spark, data_dir, EXTRACT_NAMES), keys)


def duplicate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_composite(read_extract(spark, data_dir, "facilities"),
                                       ["latitude", "longitude"])


def shared_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.one_name_many_ids(read_extract(spark, data_dir, "customers"),
                                     "customer_name", "customer_id")


def customer_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.frequency_by_count(read_extract(spark, data_dir, "customers"), "customer_type")


def credit_terms_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.frequency_by_value(read_extract(spark, data_dir, "customers"),
                                      "credit_terms_days")


def most_shared_customer_name(customers: DataFrame) -> str | None:
    """The name held by the most distinct ids, ties by name; one row reaches the driver."""
    row = (profile.one_name_many_ids(customers, "customer_name", "customer_id")
           .orderBy(F.desc("distinct_ids"), "customer_name").select("customer_name").first())
    return row[0] if row else None


def customer_name_lookup(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Customer rows with exactly this name; by default the most shared name."""
    customers = read_extract(spark, data_dir, "customers")
    if name is None:
        name = most_shared_customer_name(customers)
    return profile.lookup_value(customers, "customer_name", name)


def most_shared_coordinates(facilities: DataFrame) -> tuple[float, float] | None:
    row = (profile.duplicate_keys(
        facilities.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & ~F.isnan("latitude") & ~F.isnan("longitude")),
        ["latitude", "longitude"])
        .orderBy(F.desc("occurrences"), "latitude", "longitude").first())
    return (row["latitude"], row["longitude"]) if row else None


def facility_coordinate_lookup(spark: SparkSession, data_dir: str, lat: float | None = None,
                               lon: float | None = None) -> DataFrame:
    """Facility rows at exactly this point; by default the most shared point."""
    facilities = read_extract(spark, data_dir, "facilities")
    if lat is None or lon is None:
        point = most_shared_coordinates(facilities) or (0.0, 0.0)
    else:
        point = (lat, lon)
    return profile.lookup_coordinates(facilities, "latitude", "longitude", point)


# Reference SQL (DuckDB) over views named after the extracts -------------------------------

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS total_rows FROM {n}" for n in EXTRACT_NAMES)

TABLE_PREVIEW_SQL = "SELECT * FROM trips ORDER BY trip_id LIMIT 100"

DRIVER_ROSTER_EXTRACT_SQL = f"SELECT {', '.join(ROSTER_COLUMNS)} FROM drivers"

COLUMN_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS value, "
    f"count(*)::BIGINT AS rows FROM {t} GROUP BY {c}"
    for t, cols in CATEGORICAL_COLUMNS.items() for c in cols)

TEXT_LENGTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, length(rtrim({c}))::INTEGER AS text_length, "
    f"count(*)::BIGINT AS rows FROM {t} GROUP BY 3"
    for t, cols in CODE_COLUMNS.items() for c in cols)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {SPECS[n].id_column}::VARCHAR AS key_value, "
    f"count(*)::BIGINT AS occurrences FROM {n} GROUP BY {SPECS[n].id_column} HAVING count(*) > 1"
    for n in EXTRACT_NAMES)

DUPLICATE_COORDINATES_SQL = """
SELECT latitude, longitude, count(*)::BIGINT AS occurrences
FROM facilities GROUP BY latitude, longitude HAVING count(*) > 1
ORDER BY occurrences DESC, latitude NULLS FIRST, longitude NULLS FIRST
"""

SHARED_CUSTOMER_NAMES_SQL = """
SELECT customer_name, count(DISTINCT customer_id)::BIGINT AS distinct_ids
FROM customers WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING count(DISTINCT customer_id) > 1
"""

CUSTOMER_TYPE_FREQUENCY_SQL = """
SELECT customer_type, count(*)::BIGINT AS rows FROM customers
GROUP BY customer_type ORDER BY rows DESC, customer_type NULLS FIRST
"""

CREDIT_TERMS_FREQUENCY_SQL = """
SELECT credit_terms_days, count(*)::BIGINT AS rows FROM customers
GROUP BY credit_terms_days ORDER BY credit_terms_days NULLS FIRST
"""

CUSTOMER_NAME_LOOKUP_SQL = """
WITH target AS (
  SELECT customer_name FROM customers WHERE customer_name IS NOT NULL
  GROUP BY customer_name HAVING count(DISTINCT customer_id) > 1
  ORDER BY count(DISTINCT customer_id) DESC, customer_name LIMIT 1)
SELECT c.* FROM customers c JOIN target t ON c.customer_name = t.customer_name
"""

FACILITY_COORDINATE_LOOKUP_SQL = """
WITH target AS (
  SELECT latitude, longitude FROM facilities
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  GROUP BY latitude, longitude HAVING count(*) > 1
  ORDER BY count(*) DESC, latitude, longitude LIMIT 1)
SELECT f.* FROM facilities f JOIN target t ON f.latitude = t.latitude AND f.longitude = t.longitude
"""


def _min_max_select(table: str) -> list[str]:
    from pyspark.sql import types as T
    out = []
    for c in SPECS[table].columns:
        if isinstance(c.dtype, (T.StringType,)):
            continue
        if isinstance(c.dtype, (T.DateType, T.TimestampNTZType)):
            out.append(f"SELECT '{table}' AS table_name, '{c.name}' AS column_name, "
                       f"count({c.name})::BIGINT AS non_null, NULL::DOUBLE AS min_number, "
                       f"NULL::DOUBLE AS max_number, min({c.name})::TIMESTAMP AS min_time, "
                       f"max({c.name})::TIMESTAMP AS max_time FROM {table}")
        else:
            out.append(f"SELECT '{table}' AS table_name, '{c.name}' AS column_name, "
                       f"count({c.name})::BIGINT AS non_null, min({c.name})::DOUBLE AS min_number, "
                       f"max({c.name})::DOUBLE AS max_number, NULL::TIMESTAMP AS min_time, "
                       f"NULL::TIMESTAMP AS max_time FROM {table}")
    return out


COLUMN_MIN_MAX_SQL = "\nUNION ALL\n".join(q for n in EXTRACT_NAMES for q in _min_max_select(n))
