"""Which free truck picks up which booked load, so that the fleet runs the fewest empty miles.

Miles depend only on where a truck stands and where a load waits. So trucks and loads are counted
by city, the moves between cities are planned on those counts, and each move is then filled with
trucks and loads. However large the fleet is, the plan itself has one number for each pair of cities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.graph import shortest_lanes
from fleetlake.session import shared_table

MOVES = ("place struct<city: string, state: string>, origin struct<city: string, state: string>, empty_miles bigint, "
         "first_truck bigint, last_truck bigint, first_load bigint")


def cheapest_moves(trucks: np.ndarray, loads: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """How many trucks go from each place to each origin: as many as possible, over the fewest miles.

    ``miles`` is infinite where there is no way. Trucks are added along the cheapest change of the plan
    so far, which may send planned trucks elsewhere; so every stage is the cheapest of its size.
    """
    trucks, loads, moves = trucks.copy(), loads.copy(), np.zeros(miles.shape, np.int64)
    while True:
        at_place, at_origin = np.where(trucks > 0, 0.0, np.inf), np.full(len(loads), np.inf)
        from_origin, from_place = np.full(len(trucks), -1), np.full(len(loads), -1)
        changed = len(trucks) > 0 and len(loads) > 0
        while changed:
            there = at_place[:, None] + miles
            better = there.min(axis=0) < at_origin
            from_place[better], at_origin[better] = there.argmin(axis=0)[better], there.min(axis=0)[better]
            back = np.where(moves > 0, at_origin - np.where(moves > 0, miles, 0), np.inf)
            better = back.min(axis=1) < at_place
            from_origin[better], at_place[better] = back.argmin(axis=1)[better], back.min(axis=1)[better]
            changed = better.any()
        open_ = np.where(loads > 0, at_origin, np.inf)
        if not len(open_) or not np.isfinite(open_.min(initial=np.inf)):
            return moves
        origin, steps = int(open_.argmin()), []
        size = loads[origin]
        while True:
            place = from_place[origin]
            steps.append((place, origin, 1))
            if from_origin[place] < 0:
                break
            origin = from_origin[place]
            steps.append((place, origin, -1))
            size = min(size, moves[place, origin])
        size = min(size, trucks[place])
        for i, j, way in steps:
            moves[i, j] += way * size
        trucks[place] -= size
        loads[steps[0][1]] -= size


def waiting_loads(loads: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """(load_id, origin) of booked loads that no trip names, where the origin is known."""
    return (loads.where("load_status = 'Booked'").join(_ends(routes, "origin"), "route_id")
            .join(trips.select("load_id"), "load_id", "left_anti").select("load_id", "origin"))


def free_trucks(trucks: DataFrame, trips: DataFrame, loads: DataFrame, routes: DataFrame) -> DataFrame:
    """(truck_id, place) of active trucks whose last trip is completed; they stand at its destination."""
    last = (trips.where("truck_id is not null and dispatch_date is not null and coalesce(trip_status, '') != 'Cancelled'")
            .groupBy("truck_id").agg(F.max(F.struct("dispatch_date", "trip_id", "trip_status", "load_id")).alias("last")))
    ended = loads.join(_ends(routes, "destination"), "route_id").select("load_id", F.col("destination").alias("place"))
    return (trucks.where("status = 'Active'").join(last.where("last.trip_status = 'Completed'"), "truck_id")
            .select("truck_id", "last.load_id").join(ended, "load_id").select("truck_id", "place"))


def _ends(routes: DataFrame, end: str) -> DataFrame:
    city, state = f"{end}_city", f"{end}_state"
    return routes.where(F.col(city).isNotNull() & F.col(state).isNotNull()).select(
        "route_id", F.struct(F.col(city).alias("city"), F.col(state).alias("state")).alias(end))


def dispatch_plan(loads: DataFrame, trips: DataFrame, trucks: DataFrame, routes: DataFrame) -> DataFrame:
    """(load_id, truck_id, empty_miles): as many pairs as possible, with the fewest empty miles in all."""
    spark = loads.sparkSession
    waiting = shared_table(waiting_loads(loads, trips, routes), "waiting-loads")
    free = shared_table(free_trucks(trucks, trips, loads, routes), "free-trucks")
    # One row for each city at most.
    origins = {tuple(r["origin"]): r["count"] for r in waiting.groupBy("origin").count().collect()}
    places = {tuple(r["place"]): r["count"] for r in free.groupBy("place").count().collect()}
    column, row = ({city: i for i, city in enumerate(sorted(cities))} for cities in (origins, places))
    miles = np.full((len(row), len(column)), np.inf)
    for a, b, c, d, n, _ in shortest_lanes(routes).collect():
        if (a, b) in row and (c, d) in column:
            miles[row[a, b], column[c, d]] = n
    for city in row.keys() & column.keys():
        miles[row[city], column[city]] = 0
    moves = cheapest_moves(np.array([places[c] for c in row], np.int64), np.array([origins[c] for c in column], np.int64), miles)
    truck_ends, load_ends = np.cumsum(moves, axis=1), np.cumsum(moves, axis=0)
    planned = [(place, origin, int(miles[i, j]), int(truck_ends[i, j] - moves[i, j]) + 1, int(truck_ends[i, j]),
                int(load_ends[i, j] - moves[i, j]) + 1)
               for place, i in row.items() for origin, j in column.items() if moves[i, j]]
    numbered = {name: df.withColumn(f"nth_{name}", F.row_number().over(Window.partitionBy(city).orderBy(f"{name}_id")))
                for name, df, city in (("truck", free, "place"), ("load", waiting, "origin"))}
    sent = (numbered["truck"].join(spark.createDataFrame(planned, MOVES), "place")
            .where("nth_truck between first_truck and last_truck")
            .select("truck_id", "origin", "empty_miles", (F.col("first_load") + F.col("nth_truck") - F.col("first_truck")).alias("nth_load")))
    return sent.join(numbered["load"], ["origin", "nth_load"]).select("load_id", "truck_id", "empty_miles")
