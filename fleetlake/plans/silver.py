"""Silver promotion: cleansed tables written whole, plus the cleansed views reports use.

Reports do not need the silver files: ``cleansed`` gives the same rows as a lazy
plan over the extracts, so Catalyst prunes columns and pushes filters through
the cleansing into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.cleanse import cleanse, fold_found_copies, run_timestamp, with_audit
from fleetlake.operators.ingest import full_refresh
from fleetlake.functions.numeric import month_start
from fleetlake.session import lake_root
from fleetlake.sources.extracts import MONTH_PARTITION, read_extract, read_layer
from fleetlake.specs import SPECS


def cleansed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Silver rows of a table (no audit column) as a lazy plan over its extract."""
    return cleanse(read_extract(spark, data_dir, name), name)


def cleansed_whole(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The rows of ``cleansed`` for jobs that use a whole table: its repeated ids are looked up at once."""
    return cleanse(read_extract(spark, data_dir, name), name, fold_found_copies)


def cleansed_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [cleansed(spark, data_dir, n) for n in names]


def promote(spark: SparkSession, data_dir: str, name: str, run_ts: dt.datetime | None = None,
            root: str | None = None) -> DataFrame:
    """Write the silver table of an extract whole and return it as stored."""
    return publish_silver(cleansed_whole(spark, data_dir, name), name, root or lake_root(spark), run_ts)


def publish_silver(rows: DataFrame, name: str, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write cleansed rows as the silver table and return it as stored.

    Transaction tables are laid out by the month of their main date, so reports
    on a period read only that period's files. A month has a file of every task that holds rows of it.
    """
    spec = SPECS[name]
    df = with_audit(rows, run_timestamp(run_ts))
    target = f"{root}/silver/{name}"
    if spec.group == "transactions" and spec.month_column:
        full_refresh(df.withColumn(MONTH_PARTITION, month_start(spec.month_column)), target,
                     [MONTH_PARTITION], gather=False)
    else:
        full_refresh(df, target)
    return read_layer(rows.sparkSession, target).select(*df.columns)


def silver_drivers(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "drivers", run_ts)


def silver_customers(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "customers", run_ts)


def silver_facilities(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "facilities", run_ts)


def silver_routes(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "routes", run_ts)


def silver_trucks(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "trucks", run_ts)


def silver_trailers(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "trailers", run_ts)


def silver_loads(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "loads", run_ts)


def silver_trips(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "trips", run_ts)


def silver_fuel_purchases(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "fuel_purchases", run_ts)


def silver_maintenance_records(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "maintenance_records", run_ts)


def silver_delivery_events(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "delivery_events", run_ts)


def silver_safety_incidents(spark, data_dir, run_ts=None):
    return promote(spark, data_dir, "safety_incidents", run_ts)


def _silver_sql(table: str) -> str:
    from fleetlake.plans.silver_sql import cleansed_sql
    return f"SELECT * FROM ({cleansed_sql(table)})"


# Reference SQL (DuckDB): the silver rows without the run-dependent audit column.
SILVER_DRIVERS_SQL = _silver_sql("drivers")
SILVER_CUSTOMERS_SQL = _silver_sql("customers")
SILVER_FACILITIES_SQL = _silver_sql("facilities")
SILVER_ROUTES_SQL = _silver_sql("routes")
SILVER_TRUCKS_SQL = _silver_sql("trucks")
SILVER_TRAILERS_SQL = _silver_sql("trailers")
SILVER_LOADS_SQL = _silver_sql("loads")
SILVER_TRIPS_SQL = _silver_sql("trips")
SILVER_FUEL_PURCHASES_SQL = _silver_sql("fuel_purchases")
SILVER_MAINTENANCE_RECORDS_SQL = _silver_sql("maintenance_records")
SILVER_DELIVERY_EVENTS_SQL = _silver_sql("delivery_events")
SILVER_SAFETY_INCIDENTS_SQL = _silver_sql("safety_incidents")
