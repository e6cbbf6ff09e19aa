"""Lanes that trucks often run one after another."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import shared_table

#: No month has as many trips of one truck, so sequences of every length are found.
LONGEST = 100_000


def frequent_lane_sequences(trips: DataFrame, loads: DataFrame, min_share: float = 0.01, min_months: int = 10) -> DataFrame:
    """Sequences of lanes that a truck runs in this order within a month, in enough truck-months.

    Other lanes may lie between those of a sequence. A truck-month counts once for a sequence.
    """
    lanes = loads.where("route_id is not null").select("load_id", "route_id")
    run = (trips.where("truck_id is not null and dispatch_date is not null").join(lanes, "load_id")
           .groupBy("truck_id", F.trunc("dispatch_date", "month").alias("month"))
           .agg(F.sort_array(F.collect_list(F.struct("dispatch_date", "trip_id", "route_id"))).alias("trips")))
    months = shared_table(run.select(F.transform("trips.route_id", lambda lane: F.array(lane)).alias("sequence")), "truck-months")
    total = months.count()
    needed = max(min_months, ceil(Decimal(str(min_share)) * total))
    if needed > total:
        return months.select(F.flatten("sequence").alias("lanes"), F.lit(0).cast("long").alias("truck_months"),
                             F.lit(0.0).alias("share")).limit(0)
    # Half a truck-month less, so that rounding cannot move the limit.
    miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=LONGEST, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(months)
    return (found.select(F.flatten("sequence").alias("lanes"), F.col("freq").alias("truck_months"))
            .where(F.size("lanes") > 1).withColumn("share", F.col("truck_months") / F.lit(float(total))))
