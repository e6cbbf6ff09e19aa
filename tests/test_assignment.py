"""The dispatch plan against every possible plan; all rows are made up."""

import datetime as dt
import itertools

import numpy as np

from fleetlake.operators import assignment
from fleetlake.specs import SPECS


def best_plan(miles):
    """Most pairs, then fewest miles, over all ways to send trucks (rows) to loads (columns)."""
    n, m = miles.shape
    wide = np.full((n, n + m), np.nan)  # a truck may stay
    wide[:, :m] = miles
    plans = ([wide[i, j] for i, j in enumerate(p) if np.isfinite(wide[i, j])] for p in itertools.permutations(range(n + m), n))
    return min((-len(p), sum(p)) for p in plans)


def test_moves_are_the_cheapest_of_all():
    random = np.random.default_rng(1)
    for _ in range(60):
        trucks, loads = random.integers(0, 3, 3), random.integers(0, 3, 3)
        miles = np.where(random.random((3, 3)) < 0.3, np.inf, random.integers(0, 9, (3, 3)))
        moves = assignment.cheapest_moves(trucks, loads, miles)
        assert (moves.sum(axis=1) <= trucks).all() and (moves.sum(axis=0) <= loads).all() and (moves >= 0).all()
        trucks, loads = np.minimum(trucks, 2), np.minimum(loads, 2)
        if trucks.sum() <= 4 and loads.sum() <= 4:
            each = np.repeat(np.repeat(miles, trucks, axis=0), loads, axis=1)
            assert (-moves.sum(), (moves * np.where(moves > 0, miles, 0)).sum()) == best_plan(each)


def table(spark, name, *rows):
    schema = SPECS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_only_free_trucks_and_waiting_loads_are_planned(spark):
    def lane(i, a, b, miles):
        return {"route_id": i, "origin_city": a, "origin_state": "TX", "destination_city": b, "destination_state": "TX",
                "typical_distance_miles": miles}
    routes = table(spark, "routes", lane("AB", "A", "B", 10), lane("BC", "B", "C", 20), lane("CA", "C", "A", 5), lane("XY", "X", "Y", 1),
                   lane("N", None, "B", 1))
    loads = table(spark, "loads", *[{"load_id": i, "route_id": r, "load_status": s} for i, r, s in (
        ("from A", "AB", "Booked"), ("from B", "BC", "Booked"), ("from X", "XY", "Booked"), ("no origin", "N", "Booked"),
        ("taken", "AB", "Booked"), ("gone", "AB", "Delivered"), ("to B", "AB", "Delivered"), ("to C", "BC", "Delivered"))])
    trip = lambda i, truck, load, day, status="Completed": {"trip_id": i, "truck_id": truck, "load_id": load, "trip_status": status,
                                                           "dispatch_date": dt.date(2024, 1, day)}
    trips = table(spark, "trips", trip("1", "at B", "to C", 1), trip("2", "at B", "to B", 2), trip("3", "at B", "taken", 3, "Cancelled"),
                  trip("4", "at C", "to C", 1), trip("5", "busy", "to C", 1), trip("6", "busy", "to B", 1, "In Progress"),
                  trip("7", "idle", "to C", 1), trip("8", "lost", None, 1))
    trucks = table(spark, "trucks", *[{"truck_id": t, "status": "Inactive" if t == "idle" else "Active"}
                                      for t in ("at B", "at C", "busy", "idle", "lost", "new")])
    got = {r["load_id"]: (r["truck_id"], r["empty_miles"]) for r in assignment.dispatch_plan(loads, trips, trucks, routes).collect()}
    assert got == {"from A": ("at C", 5), "from B": ("at B", 0)}
    assert assignment.dispatch_plan(loads.limit(0), trips, trucks, routes).count() == 0
