"""Profiles of raw extracts: projections, lookups, counts, ranges, domains and duplicates.

Each profile reads a table as given, repeats and NULLs included. Reports over
several columns unpivot them with ``stack`` and aggregate once per table, so a
table is scanned once however many columns are profiled, and every aggregate
is combined on the map side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.text import rtrim_length


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Named columns of every row, values unchanged."""
    return df.select(*cols)


def lookup_value(df: DataFrame, col: str, value) -> DataFrame:
    """Whole rows whose column equals a value exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def lookup_coordinates(df: DataFrame, lat: str, lon: str, point: tuple[float, float]) -> DataFrame:
    """Whole rows at an exact coordinate pair, compared as doubles."""
    a, b = point
    return df.where((F.col(lat) == F.lit(float(a))) & (F.col(lon) == F.lit(float(b))))


def row_count(df: DataFrame) -> DataFrame:
    """One row, total_rows; an empty table gives 0."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def min_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the minimum and maximum of each column, NULLs ignored."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """A column's domain, NULL included."""
    return df.select(col).distinct()


def distinct_lengths(df: DataFrame, col: str) -> DataFrame:
    """The set of lengths without trailing spaces."""
    return df.select(rtrim_length(col).alias("text_length")).distinct()


def duplicate_keys(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Values (NULL as one value) held by more than one row, with their counts."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def duplicate_composite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Repeated column combinations, most repeated first, then by the columns."""
    return duplicate_keys(df, cols).orderBy(F.desc("occurrences"), *[F.asc_nulls_first(c)
                                                                      for c in cols])


def one_name_many_ids(df: DataFrame, name: str, id_col: str) -> DataFrame:
    """Non-NULL names held by two or more distinct non-NULL ids."""
    return (df.where(F.col(name).isNotNull())
            .groupBy(name).agg(F.count_distinct(id_col).alias("distinct_ids"))
            .where(F.col("distinct_ids") > 1))


def frequency_by_count(df: DataFrame, col: str) -> DataFrame:
    """Rows per value (NULL included), most frequent first, then by value."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc_nulls_first(col)))


def frequency_by_value(df: DataFrame, col: str) -> DataFrame:
    """Rows per value in ascending value order, NULL first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.asc_nulls_first(col)))


def preview(df: DataFrame, n: int = 100, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in a total order; a top-k, not a full sort."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return df.limit(n)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stack(cols: Mapping[str, Column], value_name: str) -> Column:
    """An inline of (column_name, value) pairs, one per profiled column."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), v.alias(value_name))
                              for n, v in cols.items()]))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats and NULLs included."""
    return _union([df.agg(F.count(F.lit(1)).alias("total_rows"))
                   .select(F.lit(name).alias("table_name"), "total_rows")
                   for name, df in tables.items()])


def _is_number(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType,
                              T.DecimalType, T.DoubleType, T.FloatType))


def _is_time(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampNTZType, T.TimestampType))


def column_min_max(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Range and non-NULL count of every numeric, date and timestamp column.

    One aggregate per table computes all its columns; NaN sorts above every number.
    """
    frames = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if _is_number(f.dataType) or _is_time(f.dataType)]
        if not fields:
            continue
        aggs = []
        for f in fields:
            aggs += [F.count(f.name).alias(f"n_{f.name}"), F.min(f.name).alias(f"lo_{f.name}"),
                     F.max(f.name).alias(f"hi_{f.name}")]
        one = df.agg(*aggs)
        rows = []
        for f in fields:
            num = _is_number(f.dataType)
            lo, hi = F.col(f"lo_{f.name}"), F.col(f"hi_{f.name}")
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n_{f.name}").alias("non_null"),
                (lo.cast("double") if num else F.lit(None).cast("double")).alias("min_number"),
                (hi.cast("double") if num else F.lit(None).cast("double")).alias("max_number"),
                (F.lit(None).cast(T.TimestampNTZType()) if num
                 else lo.cast(T.TimestampNTZType())).alias("min_time"),
                (F.lit(None).cast(T.TimestampNTZType()) if num
                 else hi.cast(T.TimestampNTZType())).alias("max_time")))
        frames.append(one.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    return _union(frames)


def column_domains(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct stored values (NULL included) of categorical columns, with row counts."""
    frames = []
    for name, cols in columns.items():
        df = tables[name]
        frames.append(
            df.select(_stack({c: F.col(c).cast("string") for c in cols}, "value"))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", "rows"))
    return _union(frames)


def text_length_profile(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows per length without trailing spaces (NULL its own length), per column."""
    frames = []
    for name, cols in columns.items():
        df = tables[name]
        frames.append(
            df.select(_stack({c: rtrim_length(c).cast("int") for c in cols}, "text_length"))
            .groupBy("column_name", "text_length").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "text_length", "rows"))
    return _union(frames)


def duplicate_key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Key values held by two or more rows, NULL keys together as one value."""
    return _union([
        duplicate_keys(tables[name], key)
        .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                "occurrences")
        for name, key in keys.items()])
