"""Edge rows for every check: what must be flagged and what must pass."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import profile, quality as q


def flagged(spark, rule, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in q.offending_rows(df, rule).select(df.columns[0]).collect()]


def test_not_null(spark):
    r = q.check_not_null("x", q.COMPLETENESS, "v")
    got = flagged(spark, r, [("a", None), ("b", ""), ("c", "0")], "k string, v string")
    assert got == ["a"]


def test_not_blank(spark):
    r = q.check_not_blank("x", q.COMPLETENESS, "v")
    got = flagged(spark, r, [("a", None), ("b", ""), ("c", "  "), ("d", " a")], "k string, v string")
    assert sorted(got) == ["a", "b", "c"]


def test_trimmed(spark):
    r = q.check_trimmed("x", q.CONSISTENCY, "v")
    got = flagged(spark, r, [("a", " a"), ("b", "a "), ("c", None), ("d", ""), ("e", "\ta")],
                  "k string, v string")
    assert sorted(got) == ["a", "b"]


def test_clean_text(spark):
    r = q.check_clean_text("x", q.CONSISTENCY, "v")
    got = flagged(spark, r, [("a", None), ("b", ""), ("c", " a"), ("d", "a b")], "k string, v string")
    assert sorted(got) == ["a", "b", "c"]


def test_fixed_length(spark):
    r = q.check_fixed_length("x", q.VALIDITY, "v", 8)
    rows = [("a", None), ("b", "FAC0001"), ("c", "FAC000001"), ("d", "FAC00001"), ("e", "FAC00001 ")]
    assert sorted(flagged(spark, r, rows, "k string, v string")) == ["a", "b", "c"]


def test_city_state(spark):
    r = q.check_city_state("x", q.VALIDITY, "city", "state")
    rows = [("a", "  ", "TX"), ("b", "Austin", "T"), ("c", "Austin", None), ("d", "Austin", "TX")]
    assert sorted(flagged(spark, r, rows, "k string, city string, state string")) == ["a", "b", "c"]


def test_date_order(spark):
    r = q.check_date_order("x", q.VALIDITY, "s", "e")
    d = dt.date
    rows = [("a", None, d(2020, 1, 2)), ("b", d(2020, 1, 1), d(2020, 1, 1)),
            ("c", d(2020, 1, 2), d(2020, 1, 1)), ("d", d(2020, 1, 1), None), ("e", d(2020, 1, 1), d(2020, 1, 2))]
    assert sorted(flagged(spark, r, rows, "k string, s date, e date")) == ["a", "b", "c"]


def test_date_present(spark):
    r = q.check_date_present("x", q.COMPLETENESS, "v")
    rows = [("a", None), ("b", dt.date(1900, 1, 1)), ("c", dt.date(1900, 1, 2))]
    assert sorted(flagged(spark, r, rows, "k string, v date")) == ["a", "b"]


def test_future_and_floor(spark):
    as_of, floor = dt.date(2001, 1, 1), dt.date(2000, 1, 1)
    rows = [("a", dt.date(2001, 1, 2)), ("b", as_of), ("c", None), ("d", dt.date(1999, 12, 31)), ("e", floor)]
    assert flagged(spark, q.check_not_future("x", q.RANGE, "v", as_of), rows, "k string, v date") == ["a"]
    assert flagged(spark, q.check_not_before("x", q.RANGE, "v", floor), rows, "k string, v date") == ["d"]


def test_allowed_values(spark):
    r = q.check_allowed_values("x", q.VALIDITY, "v", q.ALLOWED_CREDIT_TERMS)
    rows = [("a", 20), ("b", -15), ("c", 0), ("d", 90), ("e", None)]
    assert sorted(flagged(spark, r, rows, "k string, v int")) == ["a", "b"]


def test_not_zero(spark):
    r = q.check_not_zero("x", q.VALIDITY, "v")
    assert flagged(spark, r, [("a", 0), ("b", -1), ("c", None)], "k string, v int") == ["a"]


def test_in_range(spark):
    r = q.check_in_range("x", q.RANGE, "v", -90.0, 90.0)
    rows = [("a", None), ("b", 90.0001), ("c", math.nan), ("d", 90.0), ("e", -90.0), ("f", 0.0)]
    assert sorted(flagged(spark, r, rows, "k string, v double")) == ["a", "b", "c"]


def test_zero_coordinates(spark):
    r = q.check_zero_coordinates("x", q.VALIDITY, "lat", "lon")
    rows = [("a", 0.0, 0.0), ("b", 0.0, 1.0), ("c", 0.0, None)]
    assert flagged(spark, r, rows, "k string, lat double, lon double") == ["a"]


def test_duplicate_keys_group_nulls_and_compare_exactly(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("A",), ("b",)], "v string")
    got = {r["v"]: r["occurrences"] for r in profile.duplicate_keys(df, "v").collect()}
    assert got == {"a": 2, None: 2}


def test_one_name_many_ids(spark):
    rows = [("n1", "i1"), ("n1", "i2"), ("n2", "i3"), ("n2", "i3"), ("n3", "i4"), ("n3", None)]
    df = spark.createDataFrame(rows, "name string, id string")
    got = [r["name"] for r in profile.one_name_many_ids(df, "name", "id").collect()]
    assert got == ["n1"]


def test_suite_counts_equal_standalone_checks(spark, data_dir):
    from fleetlake.sources.extracts import read_extract
    df = read_extract(spark, data_dir, "facilities")
    report = {r["check"]: r["violations"] for r in q.quality_facilities(df).collect()}
    for rule in q.facility_rules():
        assert report[rule.name] == q.offending_rows(df, rule).count(), rule.name


def test_suite_on_empty_table_reports_zero(spark, data_dir):
    from fleetlake.sources.extracts import read_extract
    empty = read_extract(spark, data_dir, "customers").limit(0)
    rows = q.quality_customers(empty, dt.date(2025, 1, 1)).collect()
    assert len(rows) == 13
    assert all(r["violations"] == 0 and r["total_rows"] == 0 and r["passed"] for r in rows)


@pytest.mark.parametrize("suite", ["drivers", "customers", "facilities"])
def test_every_rule_runs_on_planted_defects(spark, suite):
    import os
    from fleetlake.plans import checks
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = getattr(checks, f"quality_{suite}")(spark, folder).collect()
    assert any(not r["passed"] for r in rows)
    assert all(r["violations"] < r["total_rows"] for r in rows)


def test_row_rules_share_one_scan(spark, data_dir):
    from fleetlake.sources.extracts import read_extract
    df = read_extract(spark, data_dir, "drivers")
    row_rules = [r for r in q.driver_rules() if not r.is_group]
    from tests.helpers import plan_text
    plan = plan_text(q.run_suite(df, row_rules), "simple")
    assert plan.count("FileScan parquet") == 1


def test_relationships_of_an_empty_child_still_report(spark, data_dir):
    from fleetlake.operators import integrity
    from fleetlake.sources.extracts import read_extracts
    names = sorted({t for rel in integrity.RELATIONSHIPS for t in (rel[0], rel[2])})
    tables = read_extracts(spark, data_dir, names)
    tables["safety_incidents"] = tables["safety_incidents"].limit(0)
    rows = {(r["child_table"], r["child_column"]): r for r in integrity.referential_integrity(tables).collect()}
    assert len(rows) == 16
    assert rows[("safety_incidents", "driver_id")]["child_rows"] == 0
    assert rows[("trips", "load_id")]["child_rows"] == tables["trips"].count()


def test_compat_trimmed_ignores_trailing_spaces(spark):
    rows = [("a", " a"), ("b", "a "), ("c", "a")]
    got = flagged(spark, q.check_trimmed("x", q.CONSISTENCY, "v", compat=True), rows, "k string, v string")
    assert got == ["a"]


def test_compat_city_state_lets_null_state_pass(spark):
    rows = [("a", "Austin", None), ("b", "Austin", "T"), ("c", "Austin", "TX")]
    got = flagged(spark, q.check_city_state("x", q.VALIDITY, "city", "state", compat=True), rows,
                  "k string, city string, state string")
    assert got == ["b"]


def test_compat_range_flags_zero(spark):
    rows = [("a", 0.0), ("b", 45.0), ("c", 91.0)]
    got = flagged(spark, q.check_in_range("x", q.RANGE, "v", -90.0, 90.0, compat=True), rows, "k string, v double")
    assert sorted(got) == ["a", "c"]


def test_compat_suite_groups_case_and_trailing_space_variants(spark):
    from fleetlake.specs import SPECS
    rows = [(i, n) + (None,) * 7 for i, n in (("F1", "Hub"), ("F2", "hub "), ("F3", "Dock"))]
    df = spark.createDataFrame(rows, SPECS["facilities"].schema)
    exact = {r["check"]: r["violations"] for r in q.quality_facilities(df).collect()}
    loose = {r["check"]: r["violations"] for r in q.quality_facilities(df, compat=True).collect()}
    assert exact["duplicate_names"] == 0 and loose["duplicate_names"] == 1


def test_compat_suites_run_on_the_extracts(spark, data_dir):
    from fleetlake.plans import checks
    for suite in (checks.quality_drivers, checks.quality_customers, checks.quality_facilities):
        exact = {r["check"]: r["violations"] for r in suite(spark, data_dir).collect()}
        loose = {r["check"]: r["violations"] for r in suite(spark, data_dir, compat=True).collect()}
        assert set(exact) == set(loose)
