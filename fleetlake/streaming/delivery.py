"""Streaming delivery events: silver ingest and hourly on-time counts per facility.

Deduplication by event_id keeps every id seen in the stream's state, with no
watermark, because an event may arrive weeks after its schedule and must still
count once. The state lives in the checkpoint (RocksDB when the session does
not choose a provider), so it scales past memory and survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.numeric import ratio
from fleetlake.operators.cleanse import clean_columns, width_ok
from fleetlake.specs import SPECS

SPEC = SPECS["delivery_events"]
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large dedup state on disk unless the session already picked a state store."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None) or \
            spark.conf.get(STATE_PROVIDER_CONF).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def cleansed_events(raw: DataFrame) -> DataFrame:
    """Accepted rows, one per event_id across the whole stream, cleansed as in silver."""
    return clean_columns(raw.where(width_ok(SPEC)).dropDuplicates(["event_id"]), SPEC)


def ingest(raw: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = True):
    """Start the silver and quarantine sinks; file sinks commit each batch exactly once."""
    use_rocksdb_state(raw.sparkSession)
    silver = cleansed_events(raw)
    rejected = raw.where(~width_ok(SPEC))

    def start(df, path, name):
        w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
             .option("checkpointLocation", f"{checkpoint}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    return [start(silver, target, "silver"), start(rejected, quarantine, "quarantine")]


def hourly_on_time(raw: DataFrame) -> DataFrame:
    """Per facility and hour of schedule: Delivery events counted once each, with on-time share."""
    e = cleansed_events(raw).where((F.col("event_type") == "Delivery") & F.col("facility_id").isNotNull())
    return (e.groupBy("facility_id", F.window("scheduled_datetime", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count("on_time_flag").alias("flagged"),
                 F.count_if(F.col("on_time_flag")).alias("on_time")))


def finish_hourly(df: DataFrame) -> DataFrame:
    return df.select("facility_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                     "deliveries", "flagged", "on_time",
                     ratio(F.col("on_time"), F.col("flagged")).alias("on_time_rate"))


def maintain_hourly(raw: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Keep the hourly table current: each batch adds the windows it changed, with their full counts.

    Late events reopen old windows, so the aggregate keeps every window in its
    state (no watermark) and runs in update mode. A batch writes a folder of its
    own and nothing else, so its work grows with what changed, and replaying it
    after a stop rewrites just that folder. ``hourly_table`` reads the result.
    """
    use_rocksdb_state(raw.sparkSession)

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish_hourly(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    w = (hourly_on_time(raw).writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def hourly_table(spark: SparkSession, target: str) -> DataFrame:
    """One row per facility and window, as the last batch that changed it left it."""
    columns = ["deliveries", "flagged", "on_time", "on_time_rate"]
    changes = spark.read.schema(HOURLY).parquet(target)
    return (changes.groupBy("facility_id", "window_start")
            .agg(F.max_by(F.struct(*columns), "batch").alias("last"))
            .select("facility_id", "window_start", *[f"last.{c}" for c in columns]))


HOURLY = ("facility_id string, window_start timestamp_ntz, deliveries bigint, flagged bigint, on_time bigint, "
          "on_time_rate double, batch bigint")
