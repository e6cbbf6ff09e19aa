"""Silver cleansing: trimmed text, canonical spellings, typed flags, one row per key.

Master tables (drivers, customers, facilities, routes, trucks, trailers) keep,
for each id, the cleaned row that sorts last column by column. That choice is a
maximum over a struct, so it runs as a hash aggregate with a map-side partial
step: an id repeated on a third of all rows is folded on the map side before the
shuffle instead of landing whole in one task.

Transaction tables first drop rows that the bronze load rejects (text wider
than declared), then fold rows that share an id, which are whole-row copies. Jobs
that use whole tables first look for the ids that repeat, so other rows stay where
they are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.text import canonical, clean_text, parse_flag, title_words
from fleetlake.session import shared_table
from fleetlake.specs import SPECS, TableSpec

#: Up to so many repeated ids are sent to every task (8 bytes each).
MOST_REPEATED_IDS = 5_000_000

AUDIT_COLUMN = "dwh_create_date"

# Canonical spellings per table and column; a value equal to one ignoring case takes it.
CANONICAL_SPELLINGS: dict[str, dict[str, tuple[str, ...]]] = {
    "drivers": {"employment_status": ("Active", "Terminated", "On Leave")},
    "customers": {"customer_type": ("Contract", "Spot", "Dedicated"),
                  "account_status": ("Active", "Inactive")},
    "facilities": {"facility_type": ("Cross-Dock", "Distribution Center", "Terminal",
                                     "Warehouse")},
    "trucks": {"fuel_type": ("Diesel", "CNG"),
               "status": ("Active", "Maintenance", "Inactive")},
    "trailers": {"trailer_type": ("Dry Van", "Refrigerated", "Flatbed"),
                 "status": ("Active", "Maintenance", "Out of Service")},
    "loads": {"load_status": ("Delivered", "Cancelled", "In Transit", "Booked"),
              "booking_type": ("Contract", "Spot", "Dedicated"),
              "load_type": ("Dry Van", "Refrigerated", "Flatbed")},
    "trips": {"trip_status": ("Completed", "In Progress", "Cancelled")},
    "maintenance_records": {"maintenance_type": ("Preventive", "Repair", "Inspection", "Tire")},
    "delivery_events": {"event_type": ("Pickup", "Delivery")},
}

UPPER_CASE: dict[str, tuple[str, ...]] = {
    "drivers": ("license_number",),
    "facilities": ("state",),
    "routes": ("origin_state", "destination_state"),
    "fuel_purchases": ("location_state",),
}

TITLE_CASE: dict[str, tuple[str, ...]] = {"trucks": ("make",)}

BOOLEAN_FLAGS: dict[str, tuple[str, ...]] = {
    "delivery_events": ("on_time_flag",),
    "safety_incidents": ("at_fault_flag", "injury_flag", "preventable_flag"),
}

# Dates that stand for a blank in the source system.
PLACEHOLDER_DATE = dt.date(1900, 1, 1)
PLACEHOLDER_DATES: dict[str, tuple[str, ...]] = {"customers": ("contract_start_date",)}


def width_ok(spec: TableSpec) -> Column:
    """True when every text value fits its declared width (NULL fits)."""
    cond = F.lit(True)
    for c in spec.text_columns:
        cond = cond & F.coalesce(F.length(F.col(c.name)) <= c.width, F.lit(True))
    return cond


def clean_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the column rules of a table; names and order stay, flags become booleans."""
    canon = CANONICAL_SPELLINGS.get(spec.name, {})
    upper = UPPER_CASE.get(spec.name, ())
    title = TITLE_CASE.get(spec.name, ())
    flags = BOOLEAN_FLAGS.get(spec.name, ())
    placeholders = PLACEHOLDER_DATES.get(spec.name, ())
    out = []
    for c in spec.columns:
        col = F.col(c.name)
        if isinstance(c.dtype, T.StringType):
            col = clean_text(col)
            if c.name in canon:
                col = canonical(col, canon[c.name])
            if c.name in upper:
                col = F.upper(col)
            if c.name in title:
                col = title_words(col)
            if c.name in flags:
                col = parse_flag(col)
        elif c.name in placeholders:
            col = F.when(col != F.lit(PLACEHOLDER_DATE), col)
        out.append(col.alias(c.name))
    return df.select(*out)


def keep_last_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: the row that sorts last comparing columns in order.

    NULL sorts lowest and text compares by code point, which is Spark's struct
    ordering; the maximum is taken by a partial-then-final hash aggregate.
    """
    rest = [c for c in df.columns if c != key]
    picked = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(F.struct(*rest)).alias("_row")))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def cleanse(df: DataFrame, name: str, fold: Callable[[DataFrame, TableSpec], DataFrame] | None = None) -> DataFrame:
    """The silver rows of one table, without the audit column.

    ``fold`` leaves one row of those that share an id in a transaction table: ``fold_copies``, or
    ``fold_found_copies`` for whole tables.
    """
    spec = SPECS[name]
    df = df.select(*spec.names)
    if spec.group == "reference":
        return keep_last_per_key(clean_columns(df, spec), spec.id_column)
    return clean_columns((fold or fold_copies)(df.where(width_ok(spec)), spec), spec)


def fold_copies(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per id for a table whose rows sharing an id are whole-row copies.

    Groups by the text columns (which the width check reads anyway) and takes
    the maximum of each other column, which for copies is the value itself. The
    aggregate buffers are fixed-width, so Spark runs a hash aggregate with a
    map-side partial step, and numeric columns a query does not use are pruned.
    """
    text = [c.name for c in spec.text_columns]
    others = [c.name for c in spec.columns if c.name not in text]
    folded = df.groupBy(*text).agg(*[F.max(c).alias(c) for c in others])
    return folded.select(*spec.names)


def fold_found_copies(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``fold_copies``, moving only those between machines whose id occurs more than once.

    Looks for the repeated ids at once, by their hashes. Where they are too many to send to every
    task, all rows are folded.
    """
    hashed = F.xxhash64(spec.id_column)
    repeated = shared_table(df.groupBy(hashed.alias("_repeated")).count().where("count > 1").select("_repeated"),
                            f"{spec.name}-repeated")
    if repeated.count() > MOST_REPEATED_IDS:
        return fold_copies(df, spec)
    found = hashed == F.col("_repeated")
    copies = df.join(F.broadcast(repeated), found, "left_semi")
    return df.join(F.broadcast(repeated), found, "left_anti").unionByName(fold_copies(copies, spec))


def with_audit(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Adds the run timestamp, one value for every row of the run."""
    return df.withColumn(AUDIT_COLUMN, F.lit(run_ts.replace(microsecond=0)).cast(T.TimestampNTZType()))


def run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    return (run_ts or dt.datetime.now()).replace(microsecond=0)


# Table-agnostic cleansing steps -----------------------------------------------------------------

def cast_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Casts columns to target types; a value that does not convert becomes NULL.

    Text becomes boolean through the flag spellings, so 'yes' and 'N' convert too.
    """
    out = []
    for c in df.columns:
        if c not in types:
            out.append(F.col(c))
            continue
        target = types[c]
        source = df.schema[c].dataType
        if isinstance(target, T.BooleanType) and isinstance(source, T.StringType):
            out.append(parse_flag(c).alias(c))
        else:
            out.append(F.col(c).try_cast(target).alias(c))
    return df.select(*out)


def standardize_text(df: DataFrame, cols, mapping: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Trims text columns (empty becomes NULL) and maps case variants to canonical spellings."""
    mapping = mapping or {}
    cols = set(cols)
    out = []
    for c in df.columns:
        if c in cols:
            v = clean_text(c)
            if c in mapping:
                v = canonical(v, mapping[c])
            out.append(v.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def handle_nulls(df: DataFrame, required=(), defaults: dict | None = None) -> DataFrame:
    """Blank text becomes NULL, listed columns get defaults, rows lacking a required value go."""
    defaults = defaults or {}
    out = []
    for f in df.schema.fields:
        v = clean_text(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        if f.name in defaults:
            v = F.coalesce(v, F.lit(defaults[f.name]).cast(f.dataType))
        out.append(v.alias(f.name))
    cleaned = df.select(*out)
    return cleaned.dropna(subset=list(required)) if required else cleaned


def deduplicate(df: DataFrame, keys, order_by=()) -> DataFrame:
    """One row per key: the one that sorts last by ``order_by``, then by every other column.

    A maximum over a struct, so it is a partial-then-final aggregate and a key with
    a third of all rows is folded on the map side; the choice never depends on how
    the input is partitioned.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    cols = order_by + rest
    picked = df.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*df.columns)
