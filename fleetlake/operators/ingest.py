"""Bronze loads: declared schemas, full refresh, rejects, quarantine and audits.

A table load writes once and never replaces a good table with a bad one:

1. The extract is read under its declared schema. Each row gets its reject
   reasons (text wider than declared, or a value its type cannot hold), and all
   rows are written to a new version of the table by the tasks that read them, split
   by a ``row_status`` of accepted or rejected. The rows of that version are then counted
   by status, which reads no column, so tasks repeated after a lost executor count once.
2. If the rejects are within ``max_rejects``, the version's accepted rows are
   published as the bronze table; otherwise the previous version stays. Rejected
   rows always go to the quarantine table with their reasons.

A rerun, or a restart after a stop at any point, leaves the same tables as one
clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from time import monotonic

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.numeric import month_start
from fleetlake.session import side_by_side
from fleetlake.sources.delimited import CORRUPT, read_delimited, read_delimited_text, split_delimited
from fleetlake.sources.extracts import MONTH_PARTITION
from fleetlake.sources.versions import publish, read_published, read_version, write_version
from fleetlake.specs import ANALYTICS_TABLES, REFERENCE_TABLES, SPECS, TRANSACTION_TABLES, TableSpec

REASONS = "_reasons"
ROW_STATUS = "row_status"  # file layout: 'accepted' or 'rejected'

# What a failed read or write raises, on the machine that plans the job or on an executor.
LOAD_ERRORS = (PySparkException, Py4JError, OSError)

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("table_group", T.StringType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()), T.StructField("status", T.StringType()),
])

#: Kept in the stored audit besides: why a table failed, and when and how long its load ran.
STORED_FIELDS = [T.StructField("error", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
                 T.StructField("duration_ms", T.LongType())]

REJECT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("bad_value", T.StringType()),
])


@dataclass
class LoadResult:
    table_name: str
    table_group: str
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    status: str
    error: str | None = None
    started_at: dt.datetime | None = None
    duration_ms: int | None = None

    def row(self) -> tuple:
        return (self.table_name, self.table_group, self.rows_read, self.rows_loaded,
                self.rows_rejected, self.status)


class BronzeLoadError(RuntimeError):
    """Raised after every table was attempted, when at least one load failed."""

    def __init__(self, results: Sequence[LoadResult]):
        failed = [r.table_name for r in results if r.status != "loaded"]
        super().__init__(f"bronze load failed for: {', '.join(failed)}")
        self.results = list(results)


def reject_details(spec: TableSpec, typed_from: Mapping[str, Column] | None = None) -> Column:
    """Array of (column_name, reason, bad_value) for every bad value of a row.

    ``typed_from`` maps a column to its raw text when the row came from a text
    extract; a non-empty raw value that did not type is 'bad_type'.
    """
    items = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.width is not None:
            items.append(F.when(F.length(col) > c.width, F.struct(
                F.lit(c.name).alias("column_name"), F.lit("too_long").alias("reason"),
                col.alias("bad_value"))))
        if typed_from and c.name in typed_from and not isinstance(c.dtype, T.StringType):
            raw = typed_from[c.name]
            items.append(F.when(raw.isNotNull() & col.isNull(), F.struct(
                F.lit(c.name).alias("column_name"), F.lit("bad_type").alias("reason"),
                raw.alias("bad_value"))))
    if not items:
        return F.array().cast("array<struct<column_name:string,reason:string,bad_value:string>>")
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def with_reasons(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*spec.names, reject_details(spec).alias(REASONS))


def quarantine_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per rejected row and bad column, from rows carrying their reasons."""
    return (df.where(F.size(REASONS) > 0)
            .select(F.lit(spec.name).alias("table_name"),
                    F.col(spec.id_column).cast("string").alias("row_key"),
                    F.inline(REASONS)))


def load_rejects(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every bad value of every row of the given extracts, repeats included."""
    frames = [quarantine_rows(with_reasons(df, SPECS[name]), SPECS[name])
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _layout(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, list[str]]:
    if spec.month_column:
        return df.withColumn(MONTH_PARTITION, month_start(spec.month_column)), [MONTH_PARTITION]
    return df, []


def full_refresh(df: DataFrame, target: str, partition_by: Sequence[str] = (), gather: bool = True) -> None:
    """Replace a table's contents whole; the old ones stay until the new ones are complete."""
    version = write_version(df, target, partition_by, gather)
    publish(df.sparkSession, target, version, df.schema, [c for c in df.columns if c not in partition_by])


def text_rows(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Rows of a delimited text extract, typed, with their reject reasons.

    Besides values that are too wide, a value that its type cannot hold and a line with the
    wrong number of fields are rejected.
    """
    text = read_delimited_text(spark, path, spec)
    raw = {c.name: F.col(f"_raw_{c.name}") for c in spec.columns}
    text = text.select(*[F.col(n).alias(f"_raw_{n}") for n in raw], CORRUPT)
    typed = text.select("*", *[(raw[c.name] if isinstance(c.dtype, T.StringType) else raw[c.name].try_cast(c.dtype))
                               .alias(c.name) for c in spec.columns])
    line = F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("field_count").alias("reason"),
                    F.col(CORRUPT).alias("bad_value"))
    reasons = F.when(F.col(CORRUPT).isNotNull(), F.array(line)).otherwise(reject_details(spec, raw))
    return typed.select(*spec.names, reasons.alias(REASONS))


def load_table(spark: SparkSession, df: DataFrame, spec: TableSpec, root: str,
               max_rejects: int = 0) -> LoadResult:
    """Write, validate and publish one bronze table; see the module notes.

    ``df`` may bring its own reject reasons, as rows of text extracts do.
    """
    target = f"{root}/bronze/{spec.name}"
    try:
        rows = df if REASONS in df.columns else with_reasons(df, spec)
        status = F.when(F.size(REASONS) == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
        rows, parts = _layout(rows.withColumn(ROW_STATUS, status), spec)
        version = write_version(rows, target, [ROW_STATUS, *parts], gather=False)
        written = read_version(spark, target, version, rows.schema)
        counts = {r[ROW_STATUS]: r["count"] for r in written.groupBy(ROW_STATUS).count().collect()}
        read, rejected = sum(counts.values()), counts.get("rejected", 0)
        full_refresh(quarantine_rows(written.where(F.col(ROW_STATUS) == "rejected"), spec),
                     f"{root}/quarantine/{spec.name}")
        if rejected > max_rejects:
            return LoadResult(spec.name, spec.group, read, 0, rejected, "failed",
                              f"{rejected} rejected rows exceed max_rejects={max_rejects}")
        publish(spark, target, version, rows.schema, spec.names, f"{ROW_STATUS} = 'accepted'")
        return LoadResult(spec.name, spec.group, read, read - rejected, rejected, "loaded")
    except LOAD_ERRORS as exc:
        return LoadResult(spec.name, spec.group, 0, 0, 0, "failed", str(exc))


def load_group(spark: SparkSession, read: Callable[[TableSpec], DataFrame],
               specs: Sequence[TableSpec], root: str, max_rejects: int = 0) -> list[LoadResult]:
    """Load every table; a failed table keeps its old copy and the rest still load."""
    def load(spec: TableSpec) -> LoadResult:
        started, clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), monotonic()
        try:
            result = load_table(spark, read(spec), spec, root, max_rejects)
        except LOAD_ERRORS as exc:
            result = LoadResult(spec.name, spec.group, 0, 0, 0, "failed", str(exc))
        return replace(result, started_at=started, duration_ms=int((monotonic() - clock) * 1000))
    return side_by_side(load, specs)


def load_times(audit: DataFrame) -> DataFrame:
    """How long each table, each group and the whole layer took to load, from the stored audit.

    Tables load side by side, so a group lasts from the first start to the last end of its tables.
    """
    timed = audit.select(
        F.inline(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in (
            ("table", F.col("table_name")), ("group", F.col("table_group")), ("layer", F.lit("bronze")))])),
        "rows_loaded", "started_at", F.timestamp_add("MILLISECOND", F.col("duration_ms"), F.col("started_at")).alias("ended_at"))
    spans = timed.groupBy("level", "name").agg(
        F.sum("rows_loaded").alias("rows_loaded"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
    return spans.select("level", "name", "rows_loaded", "started_at",
                        F.timestamp_diff("MILLISECOND", "started_at", "ended_at").alias("duration_ms"))


def audit_frame(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """The load audit as a table: one row per table loaded in the run."""
    return spark.createDataFrame([r.row() for r in results], AUDIT_SCHEMA)


def write_audit(spark: SparkSession, results: Sequence[LoadResult], root: str) -> DataFrame:
    """Store each group's audit under its name, with load times and the error text of failed tables."""
    for group in dict.fromkeys(r.table_group for r in results):
        own = [(*r.row(), r.error, r.started_at, r.duration_ms) for r in results if r.table_group == group]
        full_refresh(spark.createDataFrame(own, T.StructType(AUDIT_SCHEMA.fields + STORED_FIELDS)),
                     f"{root}/audit/{group}_load")
    return audit_frame(spark, results)


def stored_audit(spark: SparkSession, root: str) -> DataFrame:
    """The last load of every table, with its times and the error text of those that failed."""
    groups = dict.fromkeys(s.group for s in (*REFERENCE_TABLES, *TRANSACTION_TABLES, *ANALYTICS_TABLES))
    return reduce(DataFrame.unionByName, [read_published(spark, f"{root}/audit/{g}_load") for g in groups])


def finish(spark: SparkSession, results: Sequence[LoadResult], root: str,
           raise_on_failure: bool) -> DataFrame:
    audit = write_audit(spark, results, root)
    if raise_on_failure and any(r.status != "loaded" for r in results):
        raise BronzeLoadError(results)
    return audit


def load_reference(spark: SparkSession, read: Callable[[TableSpec], DataFrame], root: str,
                   max_rejects: int = 0, raise_on_failure: bool = True) -> DataFrame:
    """Reload drivers, customers, facilities, routes, trucks and trailers."""
    return finish(spark, load_group(spark, read, REFERENCE_TABLES, root, max_rejects), root,
                  raise_on_failure)


def load_transactions(spark: SparkSession, read: Callable[[TableSpec], DataFrame], root: str,
                      max_rejects: int = 0, raise_on_failure: bool = True) -> DataFrame:
    """Reload the six transaction tables, laid out by month."""
    return finish(spark, load_group(spark, read, TRANSACTION_TABLES, root, max_rejects), root,
                  raise_on_failure)


def load_analytics(spark: SparkSession, read: Callable[[TableSpec], DataFrame], root: str,
                   max_rejects: int = 0, raise_on_failure: bool = True) -> DataFrame:
    """Reload the two monthly tables, which arrive already aggregated."""
    return finish(spark, load_group(spark, read, ANALYTICS_TABLES, root, max_rejects), root,
                  raise_on_failure)


def load_bronze(spark: SparkSession, read: Callable[[TableSpec], DataFrame], root: str,
                max_rejects: int = 0, raise_on_failure: bool = True) -> DataFrame:
    """Reload all three groups in one run, continuing past failures, then raise if any failed."""
    results = load_group(spark, read, [*REFERENCE_TABLES, *TRANSACTION_TABLES, *ANALYTICS_TABLES], root, max_rejects)
    return finish(spark, results, root, raise_on_failure)


def load_text_extract(spark: SparkSession, path: str, spec: TableSpec, root: str) -> DataFrame:
    """Typed rows of a delimited text extract; rejected lines go to the quarantine with reasons.

    The text is typed once and staged, so the rejects and the accepted rows come
    from one parse of the file.
    """
    staging = f"{root}/staging/text/{spec.name}"
    full_refresh(read_delimited(spark, path, spec), staging)
    good, bad = split_delimited(read_published(spark, staging), spec)
    full_refresh(bad, f"{root}/quarantine/{spec.name}_text")
    return good
