"""Approximate aggregates: quantiles, distinct counts and heavy hitters.

Each runs as one partial-then-final aggregate: a sketch per group is built on
the map side and merged after the shuffle, so memory per group stays fixed
however many rows a facility or state holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numeric import month_start

# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# log2 of the HLL sketch's buckets: about 1.6% standard error once a group is large;
# below a few thousand drivers the sketch still holds exact hash coupons.
HLL_LG_K = 12


def detention_quantiles(events: DataFrame) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile detention per facility."""
    e = events.where(F.col("facility_id").isNotNull() & F.col("detention_minutes").isNotNull())
    q = F.percentile_approx("detention_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (e.groupBy("facility_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("facility_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def distinct_drivers_by_state(fuel: DataFrame) -> DataFrame:
    """Exact purchases and estimated distinct drivers per state and purchase month.

    The HLL sketches merge across tasks, so a state's memory stays a few
    kilobytes however many purchases it holds.
    """
    return (fuel.groupBy("location_state", month_start("purchase_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", HLL_LG_K)).cast("double")
                 .alias("drivers_estimate")))


# Facilities at or above this share of all events are reported.
BUSY_SHARE = 0.01


def busiest_facilities(events: DataFrame, share: float = BUSY_SHARE) -> DataFrame:
    """Facilities handling at least `share` of all events with a facility.

    Per-facility counts are combined on the map side, so the shuffle carries
    one partial count per facility and task; the count of all events is a
    scalar subquery over those same partial counts.
    """
    counts = (events.where(F.col("facility_id").isNotNull()).groupBy("facility_id")
              .agg(F.count(F.lit(1)).alias("events_estimate")))
    total = counts.select(F.sum("events_estimate")).scalar()
    return counts.where(F.col("events_estimate") >= F.lit(share) * total)
