"""Declared schemas of the fourteen fleet tables.

A ``TableSpec`` holds what the operational schema promises about a table: its
columns and Spark types, the declared width of every text column, its key, its
foreign keys and the load group it belongs to. Loads, checks, cleansing and the
star schema are all driven from these specs, so adding a table means adding a
spec, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP = T.TimestampNTZType()
MONEY = T.DecimalType(18, 3)
RATE = T.DecimalType(10, 2)
PRICE = T.DecimalType(10, 3)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None  # declared character width of a text column


@dataclass(frozen=True)
class TableSpec:
    name: str
    group: str  # 'reference', 'transactions' or 'analytics'
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> parent table
    month_column: str | None = None  # date or timestamp that lays a large table out by month

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def text_columns(self) -> list[Column]:
        return [c for c in self.columns if isinstance(c.dtype, T.StringType)]

    @property
    def id_column(self) -> str:
        return self.columns[0].name

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _s(name: str, width: int) -> Column:
    return Column(name, STRING, width)


def _c(name: str, dtype: T.DataType) -> Column:
    return Column(name, dtype)


DRIVERS = TableSpec(
    "drivers", "reference",
    (_s("driver_id", 20), _s("first_name", 50), _s("last_name", 50), _c("hire_date", DATE),
     _c("termination_date", DATE), _s("license_number", 50), _s("license_state", 2),
     _c("date_of_birth", DATE), _s("home_terminal", 50), _s("employment_status", 50),
     _s("cdl_class", 1), _c("years_experience", INT)),
    key=("driver_id",),
)

CUSTOMERS = TableSpec(
    "customers", "reference",
    (_s("customer_id", 20), _s("customer_name", 100), _s("customer_type", 50),
     _c("credit_terms_days", INT), _s("primary_freight_type", 50), _s("account_status", 50),
     _c("contract_start_date", DATE), _c("annual_revenue_potential", INT)),
    key=("customer_id",),
)

FACILITIES = TableSpec(
    "facilities", "reference",
    (_s("facility_id", 20), _s("facility_name", 100), _s("facility_type", 50), _s("city", 50),
     _s("state", 2), _c("latitude", DOUBLE), _c("longitude", DOUBLE), _c("dock_doors", INT),
     _s("operating_hours", 50)),
    key=("facility_id",),
)

ROUTES = TableSpec(
    "routes", "reference",
    (_s("route_id", 20), _s("origin_city", 50), _s("origin_state", 2), _s("destination_city", 50),
     _s("destination_state", 2), _c("typical_distance_miles", INT), _c("base_rate_per_mile", RATE),
     _c("fuel_surcharge_rate", RATE), _c("typical_transit_days", INT)),
    key=("route_id",),
)

TRAILERS = TableSpec(
    "trailers", "reference",
    (_s("trailer_id", 20), _c("trailer_number", INT), _s("trailer_type", 50), _c("length_feet", INT),
     _c("model_year", INT), _s("vin", 25), _c("acquisition_date", DATE), _s("status", 50),
     _s("current_location", 50)),
    key=("trailer_id",),
)

TRUCKS = TableSpec(
    "trucks", "reference",
    (_s("truck_id", 20), _c("unit_number", INT), _s("make", 50), _c("model_year", INT), _s("vin", 25),
     _c("acquisition_date", DATE), _c("acquisition_mileage", INT), _s("fuel_type", 50),
     _c("tank_capacity_gallons", INT), _s("status", 50), _s("home_terminal", 50)),
    key=("truck_id",),
)

DELIVERY_EVENTS = TableSpec(
    "delivery_events", "transactions",
    (_s("event_id", 20), _s("load_id", 20), _s("trip_id", 20), _s("event_type", 15),
     _s("facility_id", 20), _c("scheduled_datetime", TIMESTAMP), _c("actual_datetime", TIMESTAMP),
     _c("detention_minutes", INT), _s("on_time_flag", 5), _s("location_city", 50),
     _s("location_state", 2)),
    key=("event_id",),
    foreign_keys={"load_id": "loads", "trip_id": "trips", "facility_id": "facilities"},
    month_column="scheduled_datetime",
)

FUEL_PURCHASES = TableSpec(
    "fuel_purchases", "transactions",
    (_s("fuel_purchase_id", 20), _s("trip_id", 20), _s("truck_id", 20), _s("driver_id", 20),
     _c("purchase_date", TIMESTAMP), _s("location_city", 20), _s("location_state", 2),
     _c("gallons", DOUBLE), _c("price_per_gallon", PRICE), _c("total_cost", MONEY),
     _s("fuel_card_number", 20)),
    key=("fuel_purchase_id",),
    foreign_keys={"trip_id": "trips", "truck_id": "trucks", "driver_id": "drivers"},
    month_column="purchase_date",
)

LOADS = TableSpec(
    "loads", "transactions",
    (_s("load_id", 20), _s("customer_id", 20), _s("route_id", 20), _c("load_date", DATE),
     _s("load_type", 20), _c("weight_lbs", INT), _c("pieces", INT), _c("revenue", MONEY),
     _c("fuel_surcharge", MONEY), _c("accessorial_charges", INT), _s("load_status", 20),
     _s("booking_type", 20)),
    key=("load_id",),
    foreign_keys={"customer_id": "customers", "route_id": "routes"},
    month_column="load_date",
)

MAINTENANCE_RECORDS = TableSpec(
    "maintenance_records", "transactions",
    (_s("maintenance_id", 20), _s("truck_id", 20), _c("maintenance_date", DATE),
     _s("maintenance_type", 20), _c("odometer_reading", INT), _c("labor_hours", DOUBLE),
     _c("labor_cost", MONEY), _c("parts_cost", MONEY), _c("total_cost", MONEY),
     _s("facility_location", 20), _c("downtime_hours", DOUBLE), _s("service_description", 50)),
    key=("maintenance_id",),
    foreign_keys={"truck_id": "trucks"},
    month_column="maintenance_date",
)

SAFETY_INCIDENTS = TableSpec(
    "safety_incidents", "transactions",
    (_s("incident_id", 20), _s("trip_id", 20), _s("truck_id", 20), _s("driver_id", 20),
     _c("incident_date", TIMESTAMP), _s("incident_type", 50), _s("location_city", 20),
     _s("location_state", 2), _s("at_fault_flag", 5), _s("injury_flag", 5),
     _c("vehicle_damage_cost", MONEY), _c("cargo_damage_cost", MONEY), _c("claim_amount", MONEY),
     _s("preventable_flag", 5), _s("description", 200)),
    key=("incident_id",),
    foreign_keys={"trip_id": "trips", "truck_id": "trucks", "driver_id": "drivers"},
    month_column="incident_date",
)

TRIPS = TableSpec(
    "trips", "transactions",
    (_s("trip_id", 20), _s("load_id", 20), _s("driver_id", 20), _s("truck_id", 20),
     _s("trailer_id", 20), _c("dispatch_date", DATE), _c("actual_distance_miles", INT),
     _c("actual_duration_hours", DOUBLE), _c("fuel_gallons_used", DOUBLE), _c("average_mpg", DOUBLE),
     _c("idle_time_hours", DOUBLE), _s("trip_status", 15)),
    key=("trip_id",),
    foreign_keys={"load_id": "loads", "driver_id": "drivers", "truck_id": "trucks",
                  "trailer_id": "trailers"},
    month_column="dispatch_date",
)

DRIVER_MONTHLY_METRICS = TableSpec(
    "driver_monthly_metrics", "analytics",
    (_s("driver_id", 20), _c("month", DATE), _c("trips_completed", INT), _c("total_miles", INT),
     _c("total_revenue", MONEY), _c("average_mpg", PRICE), _c("total_fuel_gallons", MONEY),
     _c("on_time_delivery_rate", DOUBLE), _c("average_idle_hours", DOUBLE)),
    key=("driver_id", "month"),
)

TRUCK_UTILIZATION_METRICS = TableSpec(
    "truck_utilization_metrics", "analytics",
    (_s("truck_id", 20), _c("month", DATE), _c("trips_completed", INT), _c("total_miles", INT),
     _c("total_revenue", MONEY), _c("average_mpg", PRICE), _c("maintenance_events", INT),
     _c("maintenance_cost", MONEY), _c("downtime_hours", DOUBLE), _c("utilization_rate", DOUBLE)),
    key=("truck_id", "month"),
)

REFERENCE_TABLES = (DRIVERS, CUSTOMERS, FACILITIES, ROUTES, TRUCKS, TRAILERS)
TRANSACTION_TABLES = (LOADS, TRIPS, FUEL_PURCHASES, MAINTENANCE_RECORDS, DELIVERY_EVENTS,
                      SAFETY_INCIDENTS)
ANALYTICS_TABLES = (DRIVER_MONTHLY_METRICS, TRUCK_UTILIZATION_METRICS)
EXTRACT_TABLES = REFERENCE_TABLES + TRANSACTION_TABLES
ALL_TABLES = EXTRACT_TABLES + ANALYTICS_TABLES

SPECS: dict[str, TableSpec] = {s.name: s for s in ALL_TABLES}


def spec(name: str) -> TableSpec:
    return SPECS[name]
