"""Learned scores with Spark MLlib: late deliveries, preventable incidents, maintenance cost.

Features are built with DataFrame expressions and joins (children aggregated
or looked up by key first) and written once, as training reads them many times.
The estimators train on the executors. Each
job saves its fitted pipeline so later runs can score without retraining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import left_join_spread
from fleetlake.session import shared_table

LATE_CUTOFF = dt.datetime(2024, 7, 1)
PREVENTABLE_CUTOFF = dt.datetime(2024, 1, 1)


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    """One pass indexes all columns."""
    places, flags = [f"{c}_ix" for c in cols], [f"{c}_oh" for c in cols]
    return [StringIndexer(inputCols=cols, outputCols=places, handleInvalid="keep"),
            OneHotEncoder(inputCols=places, outputCols=flags, handleInvalid="keep")], flags


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _classifier(categorical: list[str], numeric: list[str]) -> Pipeline:
    cat_stages, cat_out = _categorical(categorical)
    assembler = VectorAssembler(inputCols=cat_out + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=cat_stages + [assembler, lr])


def _positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(scored["probability"])[1]


# Late deliveries ------------------------------------------------------------------------------

LATE_CATEGORICAL = ["facility_id", "hour", "weekday", "month"]
LATE_NUMERIC = ["distance", "weight", "early_morning", "peak_season", "lead_days", "log_distance"]


def delivery_features(events: DataFrame, trips: DataFrame, loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Delivery events with what is known before they happen."""
    d = events.where(F.col("event_type") == "Delivery").select(
        "event_id", "trip_id", "load_id", "facility_id", "scheduled_datetime", "on_time_flag")
    t = trips.select("trip_id", "driver_id", "truck_id", "dispatch_date")
    l = loads.select("load_id", "customer_id", "route_id", "weight_lbs")
    r = routes.select("route_id", "typical_distance_miles")
    j = left_join_spread(d, t, "trip_id", "trip_id", "event_id")
    j = left_join_spread(j, l, "load_id", "load_id", "event_id")
    j = left_join_spread(j, r, "route_id", "route_id", "event_id")
    ts = F.col("scheduled_datetime")
    return j.select(
        "event_id", "on_time_flag", "scheduled_datetime",
        F.coalesce(F.col("facility_id"), F.lit("none")).alias("facility_id"),
        F.hour(ts).cast("string").alias("hour"), F.dayofweek(ts).cast("string").alias("weekday"),
        F.month(ts).cast("string").alias("month"),
        F.coalesce(F.col("customer_id"), F.lit("none")).alias("customer_id"),
        F.coalesce(F.col("route_id"), F.lit("none")).alias("route_id"),
        F.coalesce(F.col("driver_id"), F.lit("none")).alias("driver_id"),
        _num(F.col("typical_distance_miles")).alias("distance"),
        F.log1p(_num(F.col("typical_distance_miles"))).alias("log_distance"),
        _num(F.col("weight_lbs")).alias("weight"),
        (F.hour(ts) < 6).cast("double").alias("early_morning"),
        F.month(ts).isin(11, 12).cast("double").alias("peak_season"),
        _num(F.datediff(ts.cast("date"), F.col("dispatch_date"))).alias("lead_days"))


def late_delivery_scores(events: DataFrame, trips: DataFrame, loads: DataFrame, routes: DataFrame,
                         model_path: str, cutoff: dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Train on flagged deliveries before the cutoff, save, and score those on or after it."""
    feats = shared_table(delivery_features(events, trips, loads, routes), "delivery-features")
    train = (feats.where((F.col("scheduled_datetime") < F.lit(cutoff)) & F.col("on_time_flag").isNotNull())
             .withColumn("label", (~F.col("on_time_flag")).cast("double")))
    model = _classifier(LATE_CATEGORICAL, LATE_NUMERIC).fit(train)
    model.write().overwrite().save(model_path)
    later = feats.where(F.col("scheduled_datetime") >= F.lit(cutoff))
    scored = PipelineModel.load(model_path).transform(later)
    return scored.select("event_id", _positive_probability(scored).alias("late_probability"))


# Preventable incidents -----------------------------------------------------------------------

PREVENTABLE_CATEGORICAL = ["incident_type", "at_fault", "injury", "location_state"]
PREVENTABLE_NUMERIC = ["vehicle_damage", "cargo_damage", "years_experience", "trip_miles"]


def incident_features(incidents: DataFrame, drivers: DataFrame, trips: DataFrame) -> DataFrame:
    i = incidents.select("incident_id", "trip_id", "driver_id", "incident_date", "incident_type",
                         "at_fault_flag", "injury_flag", "location_state", "vehicle_damage_cost",
                         "cargo_damage_cost", "preventable_flag")
    d = drivers.select("driver_id", "years_experience")
    t = trips.select("trip_id", "actual_distance_miles")
    j = left_join_spread(left_join_spread(i, d, "driver_id", "driver_id", "incident_id"),
                         t, "trip_id", "trip_id", "incident_id")
    return j.select(
        "incident_id", "incident_date", "preventable_flag",
        F.coalesce(F.col("incident_type"), F.lit("none")).alias("incident_type"),
        F.coalesce(F.col("at_fault_flag").cast("string"), F.lit("none")).alias("at_fault"),
        F.coalesce(F.col("injury_flag").cast("string"), F.lit("none")).alias("injury"),
        F.coalesce(F.col("location_state"), F.lit("none")).alias("location_state"),
        F.log1p(F.greatest(_num(F.col("vehicle_damage_cost")), F.lit(0.0))).alias("vehicle_damage"),
        F.log1p(F.greatest(_num(F.col("cargo_damage_cost")), F.lit(0.0))).alias("cargo_damage"),
        _num(F.col("years_experience")).alias("years_experience"),
        F.log1p(F.greatest(_num(F.col("actual_distance_miles")), F.lit(0.0))).alias("trip_miles"))


def preventable_incident_scores(incidents: DataFrame, drivers: DataFrame, trips: DataFrame,
                                model_path: str, cutoff: dt.datetime = PREVENTABLE_CUTOFF) -> DataFrame:
    feats = shared_table(incident_features(incidents, drivers, trips), "incident-features")
    train = (feats.where((F.col("incident_date") < F.lit(cutoff)) & F.col("preventable_flag").isNotNull())
             .withColumn("label", F.col("preventable_flag").cast("double")))
    model = _classifier(PREVENTABLE_CATEGORICAL, PREVENTABLE_NUMERIC).fit(train)
    model.write().overwrite().save(model_path)
    later = feats.where(F.col("incident_date") >= F.lit(cutoff))
    scored = PipelineModel.load(model_path).transform(later)
    return scored.select("incident_id", _positive_probability(scored).alias("preventable_probability"))


# Maintenance cost forecast --------------------------------------------------------------------

def _quarter(c: Column) -> Column:
    return F.trunc(c.cast("date"), "quarter")


def truck_quarters(maintenance: DataFrame, trucks: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per truck and calendar quarter from its first service to the last quarter seen.

    Carries the quarter's cost and events, the truck's age, miles driven in the
    quarter, and the cost of the following quarter as the learning target.
    """
    m = maintenance.where(F.col("truck_id").isNotNull() & F.col("maintenance_date").isNotNull())
    cost = (m.groupBy("truck_id", _quarter(F.col("maintenance_date")).alias("quarter"))
            .agg(F.coalesce(F.sum("total_cost"), F.lit(0)).cast("double").alias("cost"),
                 F.count(F.lit(1)).alias("events"),
                 F.max("odometer_reading").alias("odometer")))
    miles = (trips.where(F.col("truck_id").isNotNull() & (F.col("trip_status") == "Completed"))
             .groupBy("truck_id", _quarter(F.col("dispatch_date")).alias("quarter"))
             .agg(F.sum("actual_distance_miles").cast("double").alias("miles")))
    last = cost.select(F.max("quarter")).scalar()
    span = (cost.groupBy("truck_id").agg(F.min("quarter").alias("q0"))
            .select("truck_id", F.explode(F.sequence("q0", last, F.expr("INTERVAL 3 MONTHS")))
                    .alias("quarter")))
    grid = (span.join(cost, ["truck_id", "quarter"], "left").join(miles, ["truck_id", "quarter"], "left")
            .join(trucks.select("truck_id", "model_year"), "truck_id", "left"))
    w = Window.partitionBy("truck_id").orderBy("quarter")
    trailing = w.rowsBetween(-3, 0)
    return grid.select(
        "truck_id", "quarter",
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("events", F.lit(0)).cast("double").alias("events"),
        F.coalesce("miles", F.lit(0.0)).alias("miles"),
        (F.year("quarter") - F.col("model_year")).cast("double").alias("age"),
        F.avg(F.coalesce("cost", F.lit(0.0))).over(trailing).alias("trailing_cost"),
        F.sum(F.coalesce("miles", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("cumulative_miles"),
        F.lead(F.coalesce("cost", F.lit(0.0))).over(w).alias("next_cost"))


FORECAST_FEATURES = ["cost", "events", "miles", "age_known", "age", "trailing_cost", "cumulative_miles"]


def maintenance_cost_forecast(maintenance: DataFrame, trucks: DataFrame, trips: DataFrame,
                              model_path: str) -> DataFrame:
    """Next quarter's maintenance cost per truck, learned from each truck's past quarters."""
    q = truck_quarters(maintenance, trucks, trips)
    q = shared_table(q.withColumn("age_known", F.col("age").isNotNull().cast("double"))
                     .withColumn("age", F.coalesce("age", F.lit(0.0))), "truck-quarters")
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="next_cost", maxDepth=3, maxIter=30, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(q.where(F.col("next_cost").isNotNull()))
    model.write().overwrite().save(model_path)
    latest = q.where(F.col("next_cost").isNull())
    scored = PipelineModel.load(model_path).transform(latest)
    return scored.select("truck_id", F.add_months("quarter", 3).alias("forecast_quarter"),
                         F.col("cost").alias("last_quarter_cost"),
                         F.col("trailing_cost").alias("trailing_year_avg_cost"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_cost"))
