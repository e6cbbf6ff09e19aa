"""Bronze loads: typed text extracts, rejects, audits, failed tables and reruns."""

from pyspark.sql import functions as F

from fleetlake.operators import ingest
from fleetlake.sources.extracts import read_extract, read_layer
from fleetlake.specs import SPECS


def test_rejects_count_distinct_rows_of_the_audit(spark, data_dir):
    from fleetlake.plans import checks
    rejects = checks.load_rejects(spark, data_dir)
    per_table = {r["table_name"]: r["n"] for r in
                 rejects.groupBy("table_name").agg(F.count_distinct("row_key").alias("n")).collect()}
    assert per_table.get("delivery_events", 0) > 0
    assert set(rejects.select("reason").distinct().toPandas()["reason"]) <= {"too_long", "bad_type"}


def test_text_extract_load_quarantines_bad_lines(spark, tmp_path):
    # Made-up extract with one good line and one line holding a letter in a number column.
    spec = SPECS["routes"]
    (tmp_path / "r").mkdir()
    (tmp_path / "r" / "routes.csv").write_text(
        ",".join(spec.names) + "\nRTE1,A,TX,B,TX,10,1.00,0.10,1\nRTE2,A,TX,B,TX,1O,1.00,0.10,1\n")
    root = str(tmp_path / "lake")
    good = ingest.load_text_extract(spark, str(tmp_path / "r"), spec, root)
    assert [r["route_id"] for r in good.collect()] == ["RTE1"]
    bad = read_layer(spark, f"{root}/quarantine/routes_text").collect()
    assert [(r["row_key"], r["reason"]) for r in bad] == [("RTE2", "bad_type:typical_distance_miles")]


def test_rows_are_written_by_the_tasks_that_read_them(spark, data_dir, tmp_path):
    import os
    spec, root = SPECS["trips"], str(tmp_path / "lake")
    january = read_extract(spark, data_dir, "trips").where("trunc(dispatch_date, 'month') = date'2024-01-01'")
    for _ in range(2):
        january.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    result = ingest.load_table(spark, spark.read.schema(spec.schema).parquet(str(tmp_path / "in")), spec, root, 10 ** 9)
    assert result.rows_read == 2 * january.count() > 0
    assert read_layer(spark, f"{root}/bronze/trips").count() == result.rows_loaded
    (version,) = os.listdir(f"{root}/bronze/trips/versions")
    month = f"{root}/bronze/trips/versions/{version}/row_status=accepted/part_month=2024-01-01"
    assert len([f for f in os.listdir(month) if f.endswith(".parquet")]) == 2  # a shuffle would have left one


def test_reject_details_cover_every_bad_column(spark):
    spec = SPECS["safety_incidents"]
    row = ("I" * 21, None, None, None, None, None, "X" * 21, "TXS", "True", "TRUEXX", None, None, None, None, None)
    df = ingest.with_reasons(spark.createDataFrame([row], spec.schema), spec)
    got = sorted((r["column_name"], r["reason"]) for r in ingest.quarantine_rows(df, spec).collect())
    assert got == [("incident_id", "too_long"), ("injury_flag", "too_long"), ("location_city", "too_long"),
                   ("location_state", "too_long")]
