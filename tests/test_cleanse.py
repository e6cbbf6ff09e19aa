"""Silver cleansing: spellings, flags, one row per key, stable choice, whole rewrites."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators.cleanse import cleanse
from fleetlake.plans import silver
from fleetlake.specs import SPECS


def _drivers(spark, rows):
    return spark.createDataFrame(rows, SPECS["drivers"].schema)


def _driver(i, first=" Ann ", status="active", lic="dl123456789", hire=dt.date(2020, 1, 1)):
    return (i, first, "Lee", hire, None, lic, "TX", dt.date(1980, 1, 1), "Austin", status, "A", 5)


def test_text_is_trimmed_canonical_and_blank_is_null(spark):
    out = cleanse(_drivers(spark, [_driver("D1", first="   ", status=" ON LEAVE ")]), "drivers").collect()[0]
    assert out["first_name"] is None
    assert out["employment_status"] == "On Leave"
    assert out["license_number"] == "DL123456789"


def test_unknown_spelling_is_kept_trimmed(spark):
    out = cleanse(_drivers(spark, [_driver("D1", status=" retired ")]), "drivers").collect()[0]
    assert out["employment_status"] == "retired"


def test_null_ids_dropped_and_last_row_kept(spark):
    rows = [_driver("D1", status="Active"), _driver("D1", status="Terminated"), _driver(None)]
    out = cleanse(_drivers(spark, rows), "drivers").collect()
    assert len(out) == 1 and out[0]["employment_status"] == "Terminated"
    rows = [_driver("D2", first=None), _driver("D2", first="Bo")]
    out = cleanse(_drivers(spark, rows), "drivers").collect()
    assert out[0]["first_name"] == "Bo"


def test_choice_does_not_depend_on_partitioning(spark, data_dir):
    from fleetlake.sources.extracts import read_extract
    df = read_extract(spark, data_dir, "customers")
    a = sorted(map(tuple, cleanse(df, "customers").collect()))
    b = sorted(map(tuple, cleanse(df.repartition(7, "customer_name"), "customers").collect()))
    c = sorted(map(tuple, cleanse(df.orderBy(F.desc("customer_type")).coalesce(1), "customers").collect()))
    assert a == b == c


def test_flags_parse_to_booleans(spark):
    spec = SPECS["delivery_events"]
    spellings = ["True", " TRUE", "T", "yes", "Y", "1", "FALSE", "f", "No", "n", "0", "", "maybe", None]
    rows = [(f"E{i}", None, None, "delivery", None, None, None, None, s, None, None)
            for i, s in enumerate(spellings)]
    out = {r["event_id"]: r["on_time_flag"]
           for r in cleanse(spark.createDataFrame(rows, spec.schema), "delivery_events").collect()}
    assert [out[f"E{i}"] for i in range(len(spellings))] == [True] * 6 + [False] * 5 + [None] * 3


def test_over_width_transaction_rows_left_out(spark):
    spec = SPECS["trips"]
    ok = ("T1", "L1", "D1", "K1", "R1", None, 10, 1.0, 2.0, 5.0, 0.5, "completed")
    wide = ("T2", "L1", "D1", "K1", "R1", None, 10, 1.0, 2.0, 5.0, 0.5, "x" * 16)
    out = cleanse(spark.createDataFrame([ok, ok, wide], spec.schema), "trips").collect()
    assert [r["trip_id"] for r in out] == ["T1"] and out[0]["trip_status"] == "Completed"


def test_only_repeated_ids_are_folded_and_the_rows_stay_the_same(spark, monkeypatch):
    from fleetlake.operators import cleanse as steps
    spec = SPECS["trips"]
    rows = [(i, f"L{n % 5}", None, "K1", "R1", dt.date(2024, 1 + n % 12, 1), n, 1.0, 2.0, 5.0, None, "completed")
            for n, i in enumerate([f"T{n}" for n in range(30)] + [None])]
    trips = spark.createDataFrame(rows + rows[:7] + rows[:2] + rows[-1:], spec.schema)
    folded = []
    monkeypatch.setattr(steps, "fold_copies", lambda df, spec, fold=steps.fold_copies: folded.append(df.count()) or fold(df, spec))
    want = sorted(map(repr, cleanse(trips, "trips").collect()))
    assert sorted(map(repr, cleanse(trips, "trips", steps.fold_found_copies).collect())) == want and len(want) == 31
    monkeypatch.setattr(steps, "MOST_REPEATED_IDS", 7)
    assert sorted(map(repr, cleanse(trips, "trips", steps.fold_found_copies).collect())) == want
    assert folded == [41, 18, 41]  # rows moved: all, those of 8 repeated ids, and all again beyond the limit


def test_placeholder_date_becomes_null(spark):
    spec = SPECS["customers"]
    rows = [("C1", "Acme", "spot", 30, "General", "ACTIVE", dt.date(1900, 1, 1), 5)]
    out = cleanse(spark.createDataFrame(rows, spec.schema), "customers").collect()[0]
    assert out["contract_start_date"] is None and out["customer_type"] == "Spot"
    assert out["account_status"] == "Active"


def test_truck_make_is_title_cased(spark):
    spec = SPECS["trucks"]
    rows = [("K1", 1, "  vIREO heavy ", 2015, None, None, None, "diesel", 100, "ACTIVE", None)]
    out = cleanse(spark.createDataFrame(rows, spec.schema), "trucks").collect()[0]
    assert (out["make"], out["fuel_type"], out["status"]) == ("Vireo Heavy", "Diesel", "Active")


def test_promotion_rewrites_whole_and_rerun_is_identical(spark, data_dir):
    ts = dt.datetime(2025, 1, 1, 6, 0, 0)
    first = sorted(map(tuple, silver.silver_trips(spark, data_dir, ts).collect()))
    second = sorted(map(tuple, silver.silver_trips(spark, data_dir, ts).collect()))
    assert first == second
    assert len(first) == silver.cleansed(spark, data_dir, "trips").count()
    assert {r[-1] for r in first} == {ts}


def test_cast_types_turns_bad_values_into_null(spark):
    from pyspark.sql import types as T
    from fleetlake.operators.cleanse import cast_types
    df = spark.createDataFrame([("1", "yes", "2024-02-30"), ("x", "N", "2024-02-03"), (None, "maybe", None)],
                               "n string, flag string, d string")
    out = cast_types(df, {"n": T.IntegerType(), "flag": T.BooleanType(), "d": T.DateType()}).collect()
    assert [tuple(r) for r in out] == [(1, True, None), (None, False, dt.date(2024, 2, 3)), (None, None, None)]


def test_standardize_and_handle_nulls(spark):
    from fleetlake.operators.cleanse import handle_nulls, standardize_text
    df = spark.createDataFrame([(" dry van ", "  ", 3), ("FLATBED", "a", None), ("Reefer", None, 1)],
                               "kind string, note string, n int")
    std = standardize_text(df, ["kind", "note"], {"kind": ("Dry Van", "Flatbed")}).collect()
    assert [r["kind"] for r in std] == ["Dry Van", "Flatbed", "Reefer"] and std[0]["note"] is None
    out = handle_nulls(df, required=["note"], defaults={"n": 0}).collect()
    assert [(r["note"], r["n"]) for r in out] == [("a", 0)]


def test_deduplicate_picks_by_order_then_all_columns(spark):
    from fleetlake.operators.cleanse import deduplicate
    rows = [("k1", 1, "b"), ("k1", 2, "a"), ("k1", 2, "c"), ("k2", None, "z"), ("k2", 0, "a")]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    a = sorted(map(tuple, deduplicate(df, "k", ["v"]).collect()))
    b = sorted(map(tuple, deduplicate(df.repartition(3), "k", ["v"]).collect()))
    assert a == b == [("k1", 2, "c"), ("k2", 0, "a")]
