"""Plans stay on the JVM, prune columns and push filters into the scan."""

import pytest

from fleetlake.plans import explore, reports
from tests.helpers import plan_text


def test_lookup_pushes_its_filter_into_the_scan(spark, data_dir):
    plan = plan_text(explore.customer_name_lookup(spark, data_dir, "Acme Freight"))
    assert "PushedFilters: [IsNotNull(customer_name), EqualTo(customer_name,Acme Freight)]" in plan


def test_projection_reads_only_its_columns(spark, data_dir):
    plan = plan_text(explore.driver_roster_extract(spark, data_dir))
    assert "hire_date" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", ["route_profitability", "driver_scorecard", "customer_profitability",
                                 "fuel_purchase_anomalies", "seasonal_patterns"])
def test_reports_use_no_python_workers(spark, data_dir, job):
    df = getattr(reports, job)(spark, data_dir)
    df.collect()
    plan = plan_text(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "*(" in plan_text(df, "simple")


def test_report_scans_read_pruned_columns(spark, data_dir):
    plan = plan_text(reports.mpg_trend(spark, data_dir))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "average_mpg" not in schema and "idle_time_hours" not in schema
