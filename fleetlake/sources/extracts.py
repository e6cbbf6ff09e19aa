"""Read the extracts as delivered, under their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.versions import read_published
from fleetlake.specs import SPECS, TableSpec

# Column added to large tables to lay their files out by month; dropped on read.
MONTH_PARTITION = "part_month"


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str | TableSpec) -> DataFrame:
    """One extract as a DataFrame with the declared columns and types.

    The schema is given, never inferred, so the scan prunes columns and
    pushes filters without touching file footers for inference.
    """
    spec = name if isinstance(name, TableSpec) else SPECS[name]
    return spark.read.schema(spec.schema).parquet(extract_path(data_dir, spec.name))


def read_extracts(spark: SparkSession, data_dir: str,
                  names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_extract(spark, data_dir, n) for n in names}


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """A table written by a job, without its month layout column.

    Tables replaced whole are read as last published, others as their files lie there.
    """
    published = read_published(spark, path)
    if published is not None:
        return published
    df = spark.read.parquet(path)
    return df.drop(MONTH_PARTITION) if MONTH_PARTITION in df.columns else df
