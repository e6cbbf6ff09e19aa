"""Dispatch and monthly reports on a few rows with results worked out by hand; all rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from fleetlake.operators import dispatch, monthly, quality
from fleetlake.specs import SPECS


def table(spark, name, *rows):
    """Rows given as column=value; the other columns are NULL."""
    schema = SPECS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def stop(trip, kind, when, load=None, **more):
    return {"event_id": f"{trip}{load}{kind}{when}", "trip_id": trip, "load_id": load, "event_type": kind,
            "actual_datetime": when, **more}


def test_three_trips_at_once_give_three_pairs_and_touching_trips_none(spark):
    trips = table(spark, "trips", *[{"trip_id": t, "driver_id": "D1", "truck_id": k} for t, k in
                                    (("T1", "K1"), ("T2", None), ("T3", "K1"), ("T4", None))])
    spans = {"T1": (at(1), at(5)), "T2": (at(2, 6), at(2, 7)), "T3": (at(2), at(3)), "T4": (at(5), at(6))}
    events = table(spark, "delivery_events", *[e for t, (a, b) in spans.items()
                                               for e in (stop(t, "Pickup", a), stop(t, "Delivery", b))])
    got = {(r["resource"], r["trip_id"], r["other_trip_id"]): r["overlap_minutes"]
           for r in dispatch.double_booked_resources(trips, events).collect()}
    assert got == {("driver", "T1", "T2"): 60.0, ("driver", "T2", "T3"): 60.0, ("driver", "T1", "T3"): 1440.0,
                   ("truck", "T1", "T3"): 1440.0}


def test_load_lifecycle_keeps_every_load_once(spark):
    loads = table(spark, "loads", {"load_id": "L1", "load_date": dt.date(2024, 1, 1), "route_id": "R1"},
                  {"load_id": "L2", "route_id": "R9"}, {"load_id": "L3"})
    trips = table(spark, "trips", {"trip_id": "T1", "load_id": "L1", "dispatch_date": dt.date(2024, 1, 4)},
                  {"trip_id": "T2", "load_id": "L1", "dispatch_date": dt.date(2024, 1, 3)},
                  {"trip_id": "T3", "load_id": "L2", "dispatch_date": dt.date(2024, 1, 3)})
    events = table(spark, "delivery_events", stop("T1", "Pickup", at(4), "L1"), stop("T2", "Pickup", at(3), "L1"),
                   stop("T1", "Delivery", at(4, 0, 30), "L1"))
    routes = table(spark, "routes", {"route_id": "R1", "typical_transit_days": 1})
    rows = {r["load_id"]: r for r in dispatch.load_lifecycle(loads, trips, events, routes).collect()}
    assert len(rows) == 3
    assert (rows["L1"]["stage"], rows["L1"]["days_to_dispatch"], rows["L1"]["transit_hours"],
            rows["L1"]["over_typical"]) == ("delivered", 2, 24.5, True)
    assert (rows["L2"]["stage"], rows["L2"]["over_typical"]) == ("dispatched", None)
    assert rows["L3"]["stage"] == "booked"


def test_empty_moves_take_the_shortest_way_and_count_the_unknown(spark):
    def lane(rid, a, b, miles):
        return {"route_id": rid, "origin_city": a, "origin_state": "TX", "destination_city": b,
                "destination_state": "TX", "typical_distance_miles": miles}
    routes = table(spark, "routes", lane("AB", "A", "B", 10), lane("BC", "B", "C", 20), lane("CA", "C", "A", 5))
    loads = table(spark, "loads", *[{"load_id": r, "route_id": r} for r in ("AB", "BC", "CA")])
    trips = table(spark, "trips", *[
        {"trip_id": f"T{i}", "truck_id": "K1", "load_id": load, "trip_status": "Completed",
         "dispatch_date": dt.date(2024, month, 1), "actual_distance_miles": 25}
        for i, (month, load) in enumerate([(1, "AB"), (1, "BC"), (2, "BC"), (3, None), (4, "AB")])])
    row = dispatch.truck_empty_miles(trips, loads, routes).first()
    # B to B is 0 miles, C to B is 15 by way of A, and both moves of the trip without a load are unknown.
    assert row.asDict() == {"truck_id": "K1", "trips": 5, "moves": 4, "unknown_moves": 2, "empty_miles": 15,
                            "loaded_miles": 125, "empty_share": 15 / 140}


def test_lane_rates_divide_by_the_miles_of_priced_loads_only(spark):
    def load(lid, revenue, surcharge):
        return {"load_id": lid, "route_id": "R1", "load_status": "Delivered", "load_date": dt.date(2024, 1, 9),
                "revenue": revenue, "fuel_surcharge": surcharge}
    loads = table(spark, "loads", load("L1", Decimal(300), None), load("L2", None, None))
    routes = table(spark, "routes", {"route_id": "R1", "typical_distance_miles": 100, "base_rate_per_mile": Decimal(2),
                                     "fuel_surcharge_rate": Decimal(0)})
    row = monthly.lane_rate_benchmark(loads, routes).first()
    assert (row["loads"], row["revenue_per_mile"], row["rate_to_base"]) == (2, 3.0, 1.5)
    assert row["surcharge_per_mile"] is None and row["surcharge_to_rate"] is None


def test_detention_is_split_by_kind_of_stop(spark):
    events = table(spark, "delivery_events", *[
        stop("T1", kind, None, load, scheduled_datetime=at(7), detention_minutes=minutes)
        for load, kind, minutes in (("L1", "Pickup", 30), ("L2", "Delivery", None), ("L2", "Delivery", 90),
                                    ("L9", "Pickup", 60), ("L1", "Inspection", 60))])
    loads = table(spark, "loads", {"load_id": "L1", "customer_id": "C1"}, {"load_id": "L2", "customer_id": "C1"})
    rows = monthly.detention_by_customer_month(events, loads).collect()
    assert [tuple(r) for r in rows] == [("C1", dt.date(2024, 1, 1), 1, 2, 0.5, 1.5, 2.0)]


def test_driver_turnover_fills_quiet_months(spark):
    def driver(did, hired, left=None):
        return {"driver_id": did, "hire_date": hired, "termination_date": left}
    drivers = table(spark, "drivers", driver("D1", dt.date(2024, 1, 30)), driver("D2", None),
                    driver("D3", dt.date(2024, 1, 10), dt.date(2024, 3, 31)),
                    driver("D4", dt.date(2024, 3, 5), dt.date(2024, 3, 1)))
    rows = [tuple(r)[1:] for r in monthly.driver_turnover(drivers).orderBy("month").collect()]
    assert rows == [(2, 0, 2, 11.0), (0, 0, 2, 40.0), (1, 2, 1, 61.0)]


def test_no_dates_give_no_months(spark):
    assert monthly.driver_turnover(table(spark, "drivers", {"driver_id": "D1"})).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_checks_by_column_type(spark, empty):
    rows = [] if empty else [
        {"trip_id": "T1", "dispatch_date": dt.date(1999, 12, 31), "trip_status": " late", "idle_time_hours": float("nan")},
        {"trip_id": "T1", "dispatch_date": dt.date(2024, 2, 2), "trip_status": "ok", "idle_time_hours": -1.0}]
    report = quality.quality_by_column({"trips": table(spark, "trips", *rows)}, dt.date(2024, 2, 1)).collect()
    found = {(r["column_name"], r["check"]): r["violations"] for r in report if r["violations"]}
    nulls = {(c, "not_null"): 2 for c in ("load_id", "driver_id", "truck_id", "trailer_id")}
    assert found == ({} if empty else nulls | {
        ("trip_id", "unique"): 1, ("dispatch_date", "date_range"): 2, ("trip_status", "clean"): 1,
        ("idle_time_hours", "not_negative"): 1})
    assert {r["total_rows"] for r in report} == {len(rows)}
