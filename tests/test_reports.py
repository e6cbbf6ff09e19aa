"""Report edge cases that the shared data may not hold."""

import datetime as dt
from decimal import Decimal

from fleetlake.operators import kpi
from fleetlake.specs import SPECS


def _event(eid, sched, actual, etype="Delivery", flag=True, facility="F1", detention=None):
    return (eid, "L1", "T1", etype, facility, sched, actual, detention, flag, None, None)


def test_lateness_crosses_midnight(spark):
    e = spark.createDataFrame([_event("E1", dt.datetime(2024, 1, 1, 23, 50), dt.datetime(2024, 1, 2, 0, 10)),
                               _event("E2", dt.datetime(2024, 1, 1, 12, 0), dt.datetime(2024, 1, 1, 11, 0))],
                              SPECS["delivery_events"].schema)
    row = kpi.facility_delays(e).first()
    assert row["avg_lateness_minutes"] == 10.0


def _trip(tid, day, miles, gallons):
    return (tid, None, "D1", "K1", "R1", day, miles, 1.0, gallons, None, None, "Completed")


def test_missing_month_is_not_the_month_before(spark):
    t = spark.createDataFrame([_trip("T1", dt.date(2024, 1, 5), 100, 10.0),
                               _trip("T2", dt.date(2024, 4, 5), 300, 10.0)], SPECS["trips"].schema)
    rows = {r["month"]: r for r in kpi.mpg_trend(t).collect()}
    assert rows[dt.date(2024, 4, 1)]["mpg_3m"] == 30.0


def _load(lid, day, revenue, route="R1"):
    return (lid, "C1", route, day, None, 1, 1, revenue, None, None, "Delivered", None)


def test_seasonal_change_needs_the_calendar_month_before(spark):
    loads = spark.createDataFrame([_load("L1", dt.date(2024, 1, 3), Decimal(10)),
                                   _load("L2", dt.date(2024, 3, 3), Decimal(20)),
                                   _load("L3", dt.date(2024, 4, 3), Decimal(40))], SPECS["loads"].schema)
    routes = spark.createDataFrame([("R1", "A", "TX", "B", "TX", 10, None, None, 1)], SPECS["routes"].schema)
    rows = {r["month"]: r for r in kpi.seasonal_patterns(loads, routes).collect()}
    assert rows[dt.date(2024, 3, 1)]["loads_change"] is None
    assert rows[dt.date(2024, 4, 1)]["loads_change"] == 0
    assert rows[dt.date(2024, 4, 1)]["rate_change"] == 2.0


def test_zero_miles_give_null_rates(spark):
    trucks = spark.createDataFrame([("K1",) + (None,) * 10], SPECS["trucks"].schema)
    t = spark.createDataFrame([], SPECS["trips"].schema)
    m = spark.createDataFrame([], SPECS["maintenance_records"].schema)
    row = kpi.maintenance_cost_per_mile(trucks, t, m).first()
    assert row["miles"] == 0 and row["cost_per_mile"] is None and row["maintenance_cost"] == 0


def _fuel(fid, minute, card="C1", gallons=50.0, second=0):
    return (fid, None, "K1", None, dt.datetime(2024, 1, 1, 10, minute, second), None, None, gallons,
            Decimal("3.000"), Decimal("150.000"), card)


def test_double_swipes_within_five_minutes(spark):
    rows = [_fuel("F1", 0), _fuel("F2", 2), _fuel("F3", 30), _fuel("F4", 30), _fuel("F5", 40, card=None),
            _fuel("F6", 40, card=None), _fuel("F7", 35, gallons=51.0), _fuel("F8", 35, second=1)]
    f = spark.createDataFrame(rows, SPECS["fuel_purchases"].schema)
    trucks = spark.createDataFrame([], SPECS["trucks"].schema)
    got = {r["fuel_purchase_id"] for r in kpi.fuel_purchase_anomalies(f, trucks).collect()
           if r["reason"] == "double_swipe"}
    assert got == {"F2", "F4"}


def test_experience_bands_have_inclusive_upper_bounds(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(y,) for y in (0, 2, 3, 5, 6, 10, 11, 20, 21, 40, None)], "y int")
    got = [r[0] for r in df.select(kpi.experience_band(F.col("y"))).collect()]
    assert got == ["0-2", "0-2", "3-5", "3-5", "6-10", "6-10", "11-20", "11-20", "21+", "21+", None]
