"""Learned scores against held-out labels."""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetlake.operators import models
from fleetlake.plans import learn
from fleetlake.plans.silver import cleansed


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _auc(scored, labels, score_col):
    j = scored.join(labels, scored.columns[0])
    assert 0.0 <= j.agg(F.min(score_col)).first()[0] and j.agg(F.max(score_col)).first()[0] <= 1.0
    return j.count(), BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(j)


def test_late_delivery_scores_rank_late_events_first(spark, folder, tmp_path):
    scored = learn.late_delivery_model(spark, folder, str(tmp_path))
    labels = (cleansed(spark, folder, "delivery_events")
              .select("event_id", (~F.col("on_time_flag")).cast("double").alias("label")).where("label is not null"))
    n, auc = _auc(scored, labels, "late_probability")
    assert n >= 1000 and auc >= 0.58
    assert os.path.isdir(tmp_path / "models" / "late_delivery")


def test_preventable_scores(spark, folder, tmp_path):
    scored = learn.preventable_incident_model(spark, folder, str(tmp_path))
    labels = (cleansed(spark, folder, "safety_incidents")
              .select("incident_id", F.col("preventable_flag").cast("double").alias("label"))
              .where("label is not null"))
    n, auc = _auc(scored, labels, "preventable_probability")
    assert n >= 200 and auc >= 0.70


def test_maintenance_forecast_covers_every_serviced_truck(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    f = learn.maintenance_cost_forecast(spark, folder, str(tmp_path))
    trucks = (cleansed(spark, folder, "maintenance_records")
              .where("truck_id is not null and maintenance_date is not null").select("truck_id").distinct())
    assert f.select("truck_id").distinct().count() == trucks.count() == f.count()
    assert f.where("forecast_cost < 0").count() == 0


def test_maintenance_forecast_beats_the_trailing_average_on_a_held_out_quarter(spark, tmp_path):
    """Made-up trucks: even ones cost 100 a quarter, odd ones 4000 in every second quarter."""
    def cost(truck, quarter):
        return 100.0 if truck % 2 == 0 else 4000.0 * ((quarter + truck // 2) % 2)

    seen, trucks = 12, range(20)
    records = [(f"T{t}", dt.datetime(2020 + q // 4, 3 * (q % 4) + 1, 5), cost(t, q), 1000 * q)
               for t in trucks for q in range(seen)]
    maintenance = spark.createDataFrame(
        records, "truck_id string, maintenance_date timestamp, total_cost double, odometer_reading int")
    fleet = spark.createDataFrame([(f"T{t}", 2018) for t in trucks], "truck_id string, model_year int")
    trips = spark.createDataFrame(
        [], "truck_id string, trip_status string, dispatch_date date, actual_distance_miles int")
    rows = models.maintenance_cost_forecast(maintenance, fleet, trips, str(tmp_path / "model")).collect()
    assert len(rows) == len(trucks)

    def error(column):
        return sum(abs(r[column] - cost(int(r["truck_id"][1:]), seen)) for r in rows) / len(rows)

    assert error("forecast_cost") < 100 < error("trailing_year_avg_cost")
