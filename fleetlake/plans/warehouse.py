"""The whole warehouse in one run: bronze, then silver from bronze, then gold from silver."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import model
from fleetlake.operators.cleanse import cleanse, fold_found_copies
from fleetlake.operators.ingest import LOAD_ERRORS, full_refresh, load_group
from fleetlake.plans import gold, silver
from fleetlake.plans.bronze import extract_reader
from fleetlake.session import lake_root, side_by_side
from fleetlake.sources.extracts import read_layer
from fleetlake.specs import EXTRACT_TABLES

AUDIT = ("layer string, table_name string, rows_written bigint, rows_rejected bigint, status string, "
         "error string")


def warehouse_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the 33 tables and report the rows written to each.

    Rows with text wider than declared go to the quarantine and fail no table. A table that fails
    keeps its last copy; those that need it are skipped and keep theirs; all others go on. The
    audit, with the errors, is stored too.
    """
    root = root or lake_root(spark)
    audit = [("bronze", r.table_name, r.rows_loaded, r.rows_rejected,
              "written" if r.status == "loaded" else "failed", r.error)
             for r in load_group(spark, extract_reader(spark, data_dir), EXTRACT_TABLES, root, sys.maxsize)]
    written = {f"bronze/{name}" for _, name, _, _, status, _ in audit if status == "written"}

    def build(table: tuple[str, str, Sequence[str], Callable[..., DataFrame]]) -> tuple:
        """Publish a table from the stored tables it needs, if this run has written them all."""
        layer, name, needs, publish = table
        if not written.issuperset(needs):
            return layer, name, 0, 0, "skipped", None
        try:
            rows = publish(*[read_layer(spark, f"{root}/{n}") for n in needs]).count()
        except (*LOAD_ERRORS, gold.SurrogateKeyCollision) as exc:
            return layer, name, 0, 0, "failed", str(exc)
        written.add(f"{layer}/{name}")
        return layer, name, rows, 0, "written", None

    facts = len(gold.FACT_TABLES)
    silver_tables = [("silver", s.name, [f"bronze/{s.name}"],
                      lambda rows, name=s.name: silver.publish_silver(cleanse(rows, name, fold_found_copies), name, root))
                     for s in EXTRACT_TABLES]
    dimensions = [("gold", dim, [f"silver/{table}"], lambda rows, dim=dim: gold.write_dimension(rows, dim, root))
                  for dim, (table, _) in model.DIMENSIONS.items()]
    facts_and_months = [
        ("gold", "fact_trips", [f"silver/{t}" for t in gold.FACT_TABLES] + [f"gold/{d}" for d in gold.FACT_DIMENSIONS],
         lambda *t: gold.write_trip_fact(t[:facts], dict(zip(gold.FACT_DIMENSIONS, t[facts:])), root)),
        ("gold", "driver_monthly_metrics", ["silver/trips", "silver/loads", "silver/delivery_events"],
         lambda *t: gold.write_monthly(model.driver_monthly_metrics(*t), "driver_monthly_metrics", root)),
        ("gold", "truck_utilization_metrics", ["silver/trips", "silver/loads", "silver/maintenance_records"],
         lambda *t: gold.write_monthly(model.truck_utilization_metrics(*t), "truck_utilization_metrics", root))]
    for step in (silver_tables, dimensions, facts_and_months):
        audit += side_by_side(build, step)
    stored = f"{root}/audit/warehouse_refresh"
    full_refresh(spark.createDataFrame(audit, AUDIT), stored)
    return read_layer(spark, stored).drop("error")
