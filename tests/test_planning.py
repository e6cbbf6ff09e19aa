"""Names with typing errors, places, tours, outages and histories against brute force or answers worked out by hand.

All rows are made up.
"""

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest

from fleetlake.operators import demand, history, places, similarity, survival, tours
from fleetlake.plans.silver import cleansed
from fleetlake.specs import SPECS
from fleetlake.streaming import overdue


def table(spark, name, *rows):
    """Rows given as column=value; the other columns are NULL."""
    schema = SPECS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_the_comparison_of_all(spark):
    rng = random.Random(1)
    names = ["Café Nord", "Café Nord", "a", "ab", "", "aaaaaaaaaaaa", "aaaaaaaaaaaaaa", "aaaaaaaaaaaaaaa", "ababababababab",
             "bababababababa", "Straße Freight", "Strasse Freight", " North  Star ", "NORTH STAR", "north star"]
    for _ in range(60):
        name = "".join(rng.choices("abcdeé ", k=rng.randint(1, 16)))
        names.append(name)
        for _ in range(rng.randint(0, 3)):
            at, change = rng.randrange(len(name) + 1), rng.choice(["", "x", "b"])
            name = name[:at] + change + name[at + rng.randint(0, 1):]
            names.append(name)
    customers = table(spark, "customers", *[{"customer_id": f"C{i % 150}", "customer_name": n} for i, n in enumerate(names)],
                      {"customer_id": "C1", "customer_name": None}, {"customer_name": "ab"})
    ids = {}
    for i, n in enumerate(names):
        folded = " ".join(w for w in n.strip(" ").lower().split(" ") if w)
        if folded:
            ids.setdefault(folded, set()).add(f"C{i % 150}")
    for k in (1, 2):
        expected = {(a, b, edits(a, b), len(ids[a]), len(ids[b])) for a, b in itertools.combinations(sorted(ids), 2) if edits(a, b) <= k}
        got = [tuple(r) for r in similarity.similar_customer_names(customers, k).collect()]
        assert len(got) == len(set(got)) and set(got) == expected and len(got) > 20


def test_places_near_the_date_line_and_the_poles(spark):
    spots = {"A": (10.0, 180.0), "B": (10.0, -180.0), "C": (10.0, -179.5), "D": (89.9, 0.0), "E": (89.9, 180.0), "F": (0.0, 0.0),
             "G": (10.0, None), "H": (float("nan"), 1.0), "I": (91.0, 1.0), "J": (11.0, 180.0)}
    rows = places.nearby_facilities(table(spark, "facilities", *[
        {"facility_id": i, "latitude": lat, "longitude": lon, "dock_doors": ord(i)} for i, (lat, lon) in spots.items()])).collect()
    got = {(r["facility_id"], r["nearby_id"]): (round(r["miles"], 2), r["nearness"]) for r in rows}
    assert got == {("A", "B"): (0.0, 1), ("B", "A"): (0.0, 1), ("A", "C"): (34.02, 2), ("B", "C"): (34.02, 2),
                   ("C", "A"): (34.02, 1), ("C", "B"): (34.02, 2), ("D", "E"): (13.82, 1), ("E", "D"): (13.82, 1)}
    assert next(r for r in rows if r["nearby_id"] == "A")["dock_doors"] == ord("A")


def test_survival_counts_trucks_still_running(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    trucks = table(spark, "trucks", *[{"truck_id": t, "make": "Volvo", "model_year": 2021} for t in ("T1", "T2", "T3")],
                   {"truck_id": "T4", "make": "Volvo"})
    repair = lambda t, n, kind="Repair": {"truck_id": t, "maintenance_type": kind, "maintenance_date": None if n is None else day(n)}
    records = table(spark, "maintenance_records", repair("T1", 0), repair("T1", 0), repair("T1", 10), repair("T2", 0), repair("T2", 20),
                    repair("T3", 5), repair("T3", None), repair("T4", 1), repair("T4", 2), repair("T1", 30, "Tire"), repair(None, 1))
    rows = [tuple(r)[1:] for r in survival.truck_repair_survival(records, trucks).orderBy("days").collect()]
    # Spans end after 10 and 20 days; those of 10, 20 and 25 days are still running on day 30.
    assert rows == [("under 4", 10, 5, 1, 0.8), ("under 4", 20, 3, 1, pytest.approx(0.8 * 2 / 3))]


def test_tours_equal_the_count_of_all_subsequences(spark):
    rng = random.Random(2)
    runs = {(f"K{k}", m): rng.choices("ABCD", k=rng.randint(1, 5)) for k in range(30) for m in (1, 2)}
    loads = table(spark, "loads", *[{"load_id": f"L{r}", "route_id": r} for r in "ABCD"], {"load_id": "L0"})
    trips = [{"trip_id": f"{k}{m}{i}", "truck_id": k, "load_id": f"L{lane}", "dispatch_date": dt.date(2024, m, 1 + i // 2)}
             for (k, m), lanes in runs.items() for i, lane in enumerate(lanes)]
    trips = table(spark, "trips", *trips, {"trip_id": "x", "truck_id": "K0", "load_id": "L0", "dispatch_date": dt.date(2024, 3, 1)})
    counts = Counter(s for lanes in runs.values() for s in {s for n in range(2, 6) for s in itertools.combinations(lanes, n)})
    got = {tuple(r["lanes"]): (r["truck_months"], r["share"]) for r in tours.frequent_lane_sequences(trips, loads, 0.2).collect()}
    assert got == {s: (n, n / 60) for s, n in counts.items() if n >= 12} and got
    assert tours.frequent_lane_sequences(trips.limit(3), loads).count() == 0


def lane(a, b, miles):
    return {"route_id": f"{a}{b}{miles}", "origin_city": a, "origin_state": "TX", "destination_city": b, "destination_state": "TX",
            "typical_distance_miles": miles}


def closures(legs):
    """Cut pairs, longer pairs and added miles for each closed city, all distances worked out again."""
    def distances(closed):
        cities = sorted({c for pair in legs for c in pair if c != closed})
        far = {(a, b): 0 if a == b else legs.get((a, b), 10 ** 9) for a in cities for b in cities}
        for via, a, b in itertools.product(cities, repeat=3):
            far[a, b] = min(far[a, b], far[a, via] + far[via, b])
        return far
    whole, impact = distances(None), {}
    for closed in {c for pair in legs for c in pair}:
        left = distances(closed)
        more = [left[p] - whole[p] for p in left if p[0] != p[1] and whole[p] < 10 ** 9]
        longer = [m for m in more if 0 < m < 10 ** 8]
        impact[closed] = (sum(m > 10 ** 8 for m in more), len(longer), sum(longer))
    return impact


def test_driver_history_holds_each_version(spark, tmp_path):
    a, b, c = ({"driver_id": i, "home_terminal": t} for i, t in (("D1", "Austin"), ("D2", None), ("D3", "Reno")))
    moved = {**a, "home_terminal": "Tulsa"}
    versions = {dt.date(2022, 1, 1): [a, b], dt.date(2023, 1, 1): [moved, b, c], dt.date(2024, 1, 1): [a, c], dt.date(2025, 1, 1): [a, c, b]}
    target = str(tmp_path / "history")
    for day, rows in versions.items():
        version = table(spark, "drivers", *rows)
        stored = history.publish_history(version, "driver_id", day, target)
        again = history.publish_history(version, "driver_id", day, target)
        assert sorted(map(str, stored.collect())) == sorted(map(str, again.collect()))
    periods = {(r["driver_id"], r["valid_from"].year, r["valid_to"] and r["valid_to"].year) for r in again.collect()}
    assert periods == {("D1", 2022, 2023), ("D1", 2023, 2024), ("D1", 2024, None), ("D2", 2022, 2024), ("D2", 2025, None), ("D3", 2023, None)}
    for day, rows in versions.items():
        held = again.where((again.valid_from <= day) & (again.valid_to.isNull() | (again.valid_to > day))).select(*SPECS["drivers"].names)
        assert sorted(map(str, held.collect())) == sorted(map(str, table(spark, "drivers", *rows).collect()))
    with pytest.raises(history.OlderVersionError):
        history.publish_history(version, "driver_id", dt.date(2023, 1, 1), target)


def at(hour, minute=0):
    return dt.datetime(2024, 1, 1, hour, minute)


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    def event(i, trip, scheduled, actual, kind="Delivery"):
        return {"event_id": i, "trip_id": trip, "event_type": kind, "scheduled_datetime": scheduled, "actual_datetime": actual}
    events = [event("late", "T1", at(8), at(10, 1)), event("in grace", "T1", at(8), at(10)), event("open", "T2", at(8), None),
              event("still in time", "T2", at(14), None), event("no trip", None, at(8), at(11)), event("unknown", "T9", at(8), at(11)),
              event("undated", "T1", None, at(23, 59) - dt.timedelta(1)), event("pickup", "T1", at(8), at(15, 59), "Pickup")]
    trips = [{"trip_id": t, "driver_id": f"D{t}", "truck_id": f"K{t}"} for t in ("T1", "T2", "T3")]
    expected = {("late", "DT1", at(10, 1)), ("open", "DT2", None), ("no trip", None, at(11)), ("unknown", None, at(11))}
    for order in (1, -1):
        landing, out = tmp_path / f"landing{order}", str(tmp_path / f"out{order}")
        batches = [("trips", trips[:1]), ("delivery_events", events[:4]), ("trips", trips), ("delivery_events", events)][::order]
        for name in ("trips", "delivery_events"):
            (landing / name).mkdir(parents=True)
        for name, rows in batches:
            table(spark, name, *rows).coalesce(1).write.mode("append").parquet(str(landing / name))
            streams = [spark.readStream.schema(SPECS[n].schema).parquet(str(landing / n)) for n in ("delivery_events", "trips")]
            for query in overdue.watch_deliveries(*streams, out, f"{out}/checkpoint"):
                query.awaitTermination()
        rows = overdue.overdue_deliveries(spark, out).collect()
        assert len(rows) == 4 and {(r["event_id"], r["driver_id"], r["delivered_at"]) for r in rows} == expected
        assert {r["alert_at"] for r in rows} == {at(10)}


def test_forecast_follows_share_season_and_growth(spark):
    # Lane A has three quarters of all loads; October has twice as many as other months; all doubles in a year.
    rows = []
    for k in range(24):
        month, n = dt.date(2022 + (k + 9) // 12, (k + 9) % 12 + 1, 5), (8 if k == 12 or k == 0 else 4) * (2 if k >= 12 else 1)
        rows += [{"load_id": f"{k}-{i}", "route_id": "B" if i % 4 == 0 else "A", "load_date": month} for i in range(n)]
    rows += [{"load_id": f"later{i}", "route_id": "C", "load_date": dt.date(2024, 10, 1)} for i in range(50)]
    routes = table(spark, "routes", *[{"route_id": r} for r in "ABC"])
    got = {(r["route_id"], r["month"].month): r["expected_loads"]
           for r in demand.lane_demand_forecast(table(spark, "loads", *rows, {"load_id": "undated", "route_id": "C"}), routes).collect()}
    assert got == {("A", 10): 24.0, ("A", 11): 12.0, ("A", 12): 12.0, ("B", 10): 8.0, ("B", 11): 4.0, ("B", 12): 4.0,
                   ("C", 10): 0.0, ("C", 11): 0.0, ("C", 12): 0.0}
    assert {r["expected_loads"] for r in demand.lane_demand_forecast(table(spark, "loads"), routes).collect()} == {0.0}
