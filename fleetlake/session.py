"""Where jobs keep what they write.

Layered tables live under a lake root: the Spark setting ``spark.fleetlake.lake.root``
when a deployment sets it, otherwise the session's SQL warehouse folder, which a
cluster points at shared storage. Intermediate results that cut a long lineage
go to the folder named by ``spark.checkpoint.dir``; a session that lacks one gets
a folder under the lake root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.fleetlake.lake.root"
TABLES_AT_ONCE = 8


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def layer_path(spark: SparkSession, layer: str, table: str) -> str:
    return f"{lake_root(spark)}/{layer}/{table}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the session before use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{lake_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and tells the planner the table's
    real size, so that it broadcasts the table only where it is small.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(job: Callable, items: Iterable) -> list:
    """The job's result for each item, in order.

    Spark runs the jobs of several threads at once, so small tables do not wait for each other.
    """
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return list(pool.map(job, items))
