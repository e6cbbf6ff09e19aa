"""Star schema: surrogate keys, the trip fact's laws, and the monthly tables."""

import datetime as dt
from decimal import Decimal

from fleetlake.operators import model
from fleetlake.plans.silver import cleansed
from fleetlake.specs import SPECS


def _trip(tid, load, status="Completed", miles=100, gallons=20.0):
    return (tid, load, "D1", "K1", "R1", dt.date(2024, 3, 5), miles, 10.0, gallons, 5.0, 1.0, status)


def test_month_with_only_maintenance_stays(spark):
    trips = spark.createDataFrame([_trip("T1", None)], SPECS["trips"].schema)
    loads = spark.createDataFrame([], SPECS["loads"].schema)
    maint = spark.createDataFrame([("M1", "K1", dt.date(2024, 5, 9), "Repair", 1, 1.0, Decimal(1), Decimal(2),
                                    Decimal(3), None, 4.0, None)], SPECS["maintenance_records"].schema)
    rows = {r["month"]: r for r in model.truck_utilization_metrics(trips, loads, maint).collect()}
    may = rows[dt.date(2024, 5, 1)]
    assert may["trips_completed"] == 0 and may["utilization_rate"] == 0.0 and may["average_mpg"] is None
    assert may["maintenance_events"] == 1 and may["maintenance_cost"] == Decimal("3.000")
    march = rows[dt.date(2024, 3, 1)]
    assert march["maintenance_events"] == 0 and march["average_mpg"] == Decimal("5.000")
    assert abs(march["utilization_rate"] - 10.0 / (24 * 31)) < 1e-12
