"""Dispatch questions: conflicting bookings, the way of each load, and miles run empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numeric import minutes_between, ratio
from fleetlake.operators.graph import shortest_lanes
from fleetlake.operators.joins import left_join_spread
from fleetlake.operators.model import completed
from fleetlake.operators.sequence import with_previous

RESOURCES = ("driver", "truck", "trailer")


def _moved(events: DataFrame, key: str) -> DataFrame:
    """Per trip or load: its first actual pickup and its last actual delivery."""
    def at(kind):
        return F.when(F.col("event_type") == kind, F.col("actual_datetime"))
    return (events.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(at("Pickup")).alias("picked_up_at"), F.max(at("Delivery")).alias("delivered_at")))


def double_booked_resources(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Pairs of trips that use one driver, truck or trailer at the same time.

    Of two such trips, the later one starts on a day that the earlier one covers. So the later
    trip is looked up by its first day alone and the earlier one by each of its days: every pair
    meets once, and the trips of a busy resource spread over tasks by day.
    """
    spans = _moved(events, "trip_id").where(F.col("delivered_at") > F.col("picked_up_at"))
    used = (trips.join(spans, "trip_id")
            .select("trip_id", F.col("picked_up_at").alias("start"), F.col("delivered_at").alias("end"),
                    F.inline(F.array(*[F.struct(F.lit(r).alias("resource"), F.col(f"{r}_id").alias("resource_id"))
                                       for r in RESOURCES])))
            .where(F.col("resource_id").isNotNull()))
    later = used.withColumn("day", F.to_date("start"))
    earlier = used.select("resource", "resource_id", F.struct("start", "trip_id").alias("before"),
                          F.col("end").alias("before_end"),
                          F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day"))
    both = (later.join(earlier, ["resource", "resource_id", "day"])
            .where((F.struct("start", "trip_id") > F.col("before")) & (F.col("start") < F.col("before_end")))
            .withColumn("overlap_end", F.least("end", "before_end")))
    return both.select("resource", "resource_id", F.least("trip_id", "before.trip_id").alias("trip_id"),
                       F.greatest("trip_id", "before.trip_id").alias("other_trip_id"),
                       F.col("start").alias("overlap_start"), "overlap_end",
                       minutes_between("start", "overlap_end").alias("overlap_minutes"))


def load_lifecycle(loads: DataFrame, trips: DataFrame, events: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per load: when it was dispatched, picked up and delivered, and its time on the road."""
    dispatched = (trips.where(F.col("load_id").isNotNull()).groupBy("load_id")
                  .agg(F.min("dispatch_date").alias("dispatched_on")))
    typical = routes.select("route_id", "typical_transit_days")
    stage = (F.when(F.col("delivered_at").isNotNull(), "delivered").when(F.col("picked_up_at").isNotNull(), "picked_up")
             .when(F.col("dispatched_on").isNotNull(), "dispatched").otherwise("booked"))
    followed = (left_join_spread(loads, typical, "route_id", "route_id", "load_id")
                .join(dispatched, "load_id", "left").join(_moved(events, "load_id"), "load_id", "left")
                .withColumn("transit_hours", minutes_between("picked_up_at", "delivered_at") / 60))
    return followed.select(
        "load_id", "load_date", "load_status", "dispatched_on", "picked_up_at", "delivered_at", stage.alias("stage"),
        F.date_diff("dispatched_on", "load_date").alias("days_to_dispatch"), "transit_hours", "typical_transit_days",
        (F.col("transit_hours") > F.col("typical_transit_days") * 24).alias("over_typical"))


def truck_empty_miles(trips: DataFrame, loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Per truck: miles from each completed trip's destination to the next one's origin, and their share.

    A move between two cities takes the shortest way through the lane network. Moves are counted
    per truck and pair of cities before they meet the distances.
    """
    ends = routes.select("route_id", "origin_city", "origin_state", "destination_city", "destination_state")
    hauled = loads.select("load_id", "route_id").join(ends, "route_id").drop("route_id")
    run = (completed(trips).where(F.col("truck_id").isNotNull() & F.col("dispatch_date").isNotNull())
           .select("trip_id", "truck_id", "load_id", "dispatch_date", "actual_distance_miles"))
    placed = left_join_spread(run, hauled, "load_id", "load_id", "trip_id")
    moves = with_previous(placed, "truck_id", "dispatch_date", "trip_id", ["destination_city", "destination_state"])
    pair = {"prev_destination_city": "origin_city", "prev_destination_state": "origin_state",
            "origin_city": "destination_city", "origin_state": "destination_state"}
    counted = (moves.groupBy("truck_id", *[F.col(c).alias(f"move_{end}") for c, end in pair.items()])
               .agg(F.count(F.lit(1)).alias("n"), F.sum("actual_distance_miles").alias("loaded")))
    lanes = shortest_lanes(routes).select(*[F.col(end).alias(f"move_{end}") for end in pair.values()], "miles")
    same_place = ((F.col("move_origin_city") == F.col("move_destination_city"))
                  & (F.col("move_origin_state") == F.col("move_destination_state")))
    known = (counted.join(lanes, [f"move_{end}" for end in pair.values()], "left")
             .withColumn("miles", F.when(same_place, F.lit(0)).otherwise(F.col("miles"))))
    zero = F.lit(0)
    return (known.groupBy("truck_id")
            .agg(F.sum("n").alias("trips"), (F.sum("n") - 1).alias("moves"),
                 (F.sum(F.when(F.col("miles").isNull(), F.col("n")).otherwise(zero)) - 1).alias("unknown_moves"),
                 F.coalesce(F.sum(F.col("miles") * F.col("n")), zero).cast("bigint").alias("empty_miles"),
                 F.coalesce(F.sum("loaded"), zero).cast("bigint").alias("loaded_miles"))
            .withColumn("empty_share", ratio(F.col("empty_miles"), F.col("empty_miles") + F.col("loaded_miles"))))
