"""How long trucks run from one repair to the next, with those still running taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def truck_repair_survival(maintenance: DataFrame, trucks: DataFrame) -> DataFrame:
    """Per make, age band and days: the share of trucks that run longer without a further repair.

    A span starts with each repair day and ends with the truck's next one; a span that no repair
    ends is followed up to the last date of all records. Spans are counted by length first, so the
    running sums go over at most one row for each length, however many trucks there are.
    """
    last = maintenance.agg(F.max("maintenance_date").alias("last_date"))
    known = trucks.where("make is not null and model_year is not null").select("truck_id", "make", "model_year")
    repaired = (maintenance.where("maintenance_type = 'Repair' and maintenance_date is not null")
                .select("truck_id", F.col("maintenance_date").alias("repaired_on")).distinct().join(known, "truck_id"))
    following = F.lead("repaired_on").over(Window.partitionBy("truck_id").orderBy("repaired_on"))
    age = F.year("repaired_on") - F.col("model_year")
    spans = (repaired.withColumn("next_on", following).crossJoin(F.broadcast(last))  # a single row
             .select("make", F.when(age < 4, "under 4").when(age < 8, "4 to 7").otherwise("8 and over").alias("age_band"),
                     F.date_diff(F.coalesce("next_on", "last_date"), "repaired_on").alias("days"),
                     F.col("next_on").isNotNull().cast("long").alias("ended")))
    lengths = spans.groupBy("make", "age_band", "days").agg(F.count("*").alias("n"), F.sum("ended").alias("repairs"))
    group = Window.partitionBy("make", "age_band")
    risk = lengths.withColumn("at_risk", F.sum("n").over(group.orderBy(F.desc("days")))).where("repairs > 0")
    survival = F.product(1 - F.col("repairs") / F.col("at_risk")).over(group.orderBy("days"))
    return risk.select("make", "age_band", "days", "at_risk", "repairs", survival.alias("survival"))
