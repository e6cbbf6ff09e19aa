"""Long graphs, failed loads, text loads and replayed batches, on small made-up tables."""

import datetime as dt
import os

from fleetlake.operators import kpi


def test_lateness_leaves_out_events_without_an_actual_time(spark):
    at = dt.datetime(2024, 1, 1, 8)
    rows = [("F1", at, at + dt.timedelta(minutes=30), 5), ("F1", at, None, None), ("F1", at, at - dt.timedelta(hours=1), 7)]
    events = spark.createDataFrame(rows, "facility_id string, scheduled_datetime timestamp_ntz, "
                                         "actual_datetime timestamp_ntz, detention_minutes int")
    row = kpi.facility_delays(events).first()
    assert (row["events"], row["avg_lateness_minutes"], row["avg_detention_minutes"]) == (3, 15.0, 6.0)
