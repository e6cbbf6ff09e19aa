"""Model jobs: each trains on history, saves its pipeline under the lake root, and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import models
from fleetlake.plans.silver import cleansed
from fleetlake.session import lake_root


def late_delivery_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    c = {n: cleansed(spark, data_dir, n) for n in ("delivery_events", "trips", "loads", "routes")}
    return models.late_delivery_scores(c["delivery_events"], c["trips"], c["loads"], c["routes"],
                                       f"{root or lake_root(spark)}/models/late_delivery")


def preventable_incident_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    c = {n: cleansed(spark, data_dir, n) for n in ("safety_incidents", "drivers", "trips")}
    return models.preventable_incident_scores(c["safety_incidents"], c["drivers"], c["trips"],
                                              f"{root or lake_root(spark)}/models/preventable_incident")


def maintenance_cost_forecast(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    c = {n: cleansed(spark, data_dir, n) for n in ("maintenance_records", "trucks", "trips")}
    return models.maintenance_cost_forecast(c["maintenance_records"], c["trucks"], c["trips"],
                                            f"{root or lake_root(spark)}/models/maintenance_cost")
