"""Join helpers that keep hot keys and NULL keys from piling into one task.

A left join keeps rows whose key is NULL, and a hash shuffle sends all of them
to the same partition. ``spread_nulls`` replaces a NULL key by a value no real
key has, derived from the row's own id, so those rows spread evenly and still
match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of a spread NULL key. Real keys are printable text and never start with it.
NULL_KEY_PREFIX = "\u0000null:"


def spread_nulls(key: Column, row_id: Column) -> Column:
    return F.when(key.isNull(), F.concat(F.lit(NULL_KEY_PREFIX), row_id.cast("string"))).otherwise(key)


def left_join_spread(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     row_id: str) -> DataFrame:
    """left LEFT JOIN right ON left_key = right_key, with NULL left keys spread out.

    The right key column is dropped; the left keeps its own key, NULL included.
    """
    spread = "_spread_" + left_key
    lk = left.withColumn(spread, spread_nulls(F.col(left_key), F.col(row_id)))
    joined = lk.join(right.withColumnRenamed(right_key, "_rk"),
                     (F.col(spread) == F.col("_rk")) & F.col(left_key).isNotNull(), "left")
    return joined.drop("_rk", spread)
