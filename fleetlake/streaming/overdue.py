"""Alerts for overdue deliveries, with the driver and truck to call.

Delivery events and trips arrive in any order, some weeks late. Three queries keep what alerts need:
deliveries that are late or still open, their trips (a join of both streams that remembers either side
until the other arrives), and the latest actual time seen, by which open deliveries become overdue.
Nothing is ever dropped for being late, so the state grows with the trips and lies on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators.cleanse import clean_columns, width_ok
from fleetlake.specs import SPECS
from fleetlake.streaming.delivery import cleansed_events, use_rocksdb_state

GRACE_MINUTES = 120
LATE = "event_id string, trip_id string, scheduled_datetime timestamp_ntz, actual_datetime timestamp_ntz"
MATCHED = "event_id string, driver_id string, truck_id string"
CLOCK = "seen timestamp_ntz"


def alert_at(grace_minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(grace_minutes), F.col("scheduled_datetime"))


def _maybe_overdue(events: DataFrame, grace_minutes: int) -> DataFrame:
    """Deliveries that are late, or may become so as they are still open."""
    late = F.col("actual_datetime").isNull() | (F.col("actual_datetime") > alert_at(grace_minutes))
    return events.where((F.col("event_type") == "Delivery") & F.col("scheduled_datetime").isNotNull() & late).select(
        "event_id", "trip_id", "scheduled_datetime", "actual_datetime")


def watch_deliveries(events: DataFrame, trips: DataFrame, target: str, checkpoint: str, grace_minutes: int = GRACE_MINUTES,
                     available_now: bool = True) -> list[StreamingQuery]:
    """Start the queries that keep ``overdue_deliveries`` up to date from raw rows of both tables."""
    use_rocksdb_state(events.sparkSession)
    spec = SPECS["trips"]
    crews = (clean_columns(trips.where(width_ok(spec)).dropDuplicates(["trip_id"]), spec)
             .select(F.col("trip_id").alias("_trip"), "driver_id", "truck_id"))
    late = _maybe_overdue(cleansed_events(events), grace_minutes)
    matched = late.join(crews, F.col("trip_id") == F.col("_trip")).select("event_id", "driver_id", "truck_id")

    def keep_latest(batch: DataFrame, batch_id: int) -> None:
        """One row a batch; a replayed batch rewrites its own."""
        (batch.where(width_ok(SPECS["delivery_events"])).agg(F.max("actual_datetime").alias("seen"))
         .write.mode("overwrite").parquet(f"{target}/clock/batch={batch_id}"))

    def start(writer, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{checkpoint}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def files(df: DataFrame, name: str) -> StreamingQuery:
        return start(df.writeStream.format("parquet").outputMode("append").option("path", f"{target}/{name}"), name)

    return [files(late, "late"), files(matched, "matched"), start(events.writeStream.foreachBatch(keep_latest), "clock")]


def overdue_deliveries(spark: SparkSession, target: str, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """One row per delivery that came later than its time of grace allows, or has not come by the latest time seen."""
    late = spark.read.schema(LATE).parquet(f"{target}/late")
    crews = spark.read.schema(MATCHED).parquet(f"{target}/matched")
    now = spark.read.schema(CLOCK).parquet(f"{target}/clock").agg(F.max("seen").alias("now"))
    return (late.withColumn("alert_at", alert_at(grace_minutes)).crossJoin(F.broadcast(now))  # a single row
            .where("actual_datetime is not null or alert_at < now").join(crews, "event_id", "left")
            .select("event_id", "trip_id", "driver_id", "truck_id", "scheduled_datetime", "alert_at",
                    F.col("actual_datetime").alias("delivered_at")))
