"""Tables that are replaced whole, without a moment in which they are missing.

A write goes to a new version folder and is then published by one appended record. Readers take
the last published version, so a write that fails or stops midway changes nothing for them. Older
versions stay for jobs that still read them; remove them by the storage's own expiry rules.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from time import time_ns

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECORD = "version string, schema string, columns array<string>, condition string"


def write_version(df: DataFrame, table: str, partition_by: Sequence[str] = (), gather: bool = True) -> str:
    """Write a version that nobody reads yet.

    The rows of a partition are gathered first, which moves the whole table between machines. Without
    ``gather``, every task writes its own rows of a partition to a file, which suits rows read from few large files.
    """
    version = f"{time_ns():020d}"
    if partition_by and gather:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(f"{table}/versions/{version}")
    return version


def read_version(spark: SparkSession, table: str, version: str, schema: StructType) -> DataFrame:
    """The schema is given, so a version without rows reads as an empty table."""
    return spark.read.schema(schema).parquet(f"{table}/versions/{version}")


def publish(spark: SparkSession, table: str, version: str, schema: StructType, columns: Sequence[str],
            condition: str = "true") -> None:
    """From now on the table holds the version's rows that meet the condition, with these columns."""
    record = spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"), F.lit(schema.json()).alias("schema"),
                                            F.array(*[F.lit(c) for c in columns]).alias("columns"),
                                            F.lit(condition).alias("condition"))
    record.write.mode("append").parquet(f"{table}/published")


def read_published(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as last published; None if it never was."""
    try:
        records = spark.read.schema(RECORD).parquet(f"{table}/published")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = records.orderBy(F.desc("version")).first()
    if last is None:
        return None
    rows = read_version(spark, table, last["version"], StructType.fromJson(json.loads(last["schema"])))
    return rows.where(last["condition"]).select(*last["columns"])
