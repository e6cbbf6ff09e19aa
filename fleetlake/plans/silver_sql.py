"""Reference SQL (DuckDB) for the cleansed tables, generated from the table specs.

``with_cleansed(names, body)`` prefixes a query with one CTE per table, named
``s_<table>``, holding the same rows as ``fleetlake.operators.cleanse``.
"""

from __future__ import annotations

from pyspark.sql import types as T

from fleetlake.functions.text import FALSE_SPELLINGS, TRUE_SPELLINGS
from fleetlake.operators.cleanse import (
    BOOLEAN_FLAGS, CANONICAL_SPELLINGS, PLACEHOLDER_DATES, TITLE_CASE, UPPER_CASE,
)
from fleetlake.specs import SPECS


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _column_sql(table: str, name: str, dtype) -> str:
    if not isinstance(dtype, T.StringType):
        if name in PLACEHOLDER_DATES.get(table, ()):
            return f"CASE WHEN {name} = DATE '1900-01-01' THEN NULL ELSE {name} END"
        return name
    expr = f"nullif(trim({name}), '')"
    canon = CANONICAL_SPELLINGS.get(table, {}).get(name)
    if canon:
        whens = " ".join(f"WHEN lower({expr}) = {_quote(s.lower())} THEN {_quote(s)}" for s in canon)
        expr = f"(CASE {whens} ELSE {expr} END)"
    if name in UPPER_CASE.get(table, ()):
        expr = f"upper({expr})"
    if name in TITLE_CASE.get(table, ()):
        expr = (f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
                f"lambda w: upper(w[1:1]) || w[2:]), ' ')")
    if name in BOOLEAN_FLAGS.get(table, ()):
        t = ", ".join(_quote(s) for s in TRUE_SPELLINGS)
        f = ", ".join(_quote(s) for s in FALSE_SPELLINGS)
        expr = (f"(CASE WHEN lower(trim({name})) IN ({t}) THEN true "
                f"WHEN lower(trim({name})) IN ({f}) THEN false END)")
    return expr


def cleansed_sql(table: str) -> str:
    spec = SPECS[table]
    cols = ", ".join(f"{_column_sql(table, c.name, c.dtype)} AS {c.name}" for c in spec.columns)
    idc = spec.id_column
    if spec.group == "reference":
        order = ", ".join(f"{c.name} DESC NULLS LAST" for c in spec.columns[1:])
        return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {idc} "
                f"ORDER BY {order}) AS _rn FROM (SELECT {cols} FROM {table}) WHERE {idc} IS NOT NULL) "
                f"WHERE _rn = 1")
    fits = " AND ".join(f"({c.name} IS NULL OR length({c.name}) <= {c.width})" for c in spec.text_columns)
    return (f"SELECT {cols} FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {idc}) AS _rn FROM {table} WHERE {fits}) WHERE _rn = 1)")


def with_cleansed(tables, body: str) -> str:
    ctes = ",\n".join(f"s_{t} AS ({cleansed_sql(t)})" for t in tables)
    return f"WITH {ctes}{body}" if body.lstrip().startswith(",") else f"WITH {ctes}\n{body}"


# Trips with the money of their load: the smallest trip_id of a load takes it, the rest carry 0.
TRIP_MONEY_CTE = """
t_money AS (
  SELECT t.*, l.customer_id, l.route_id,
    CASE WHEN l.load_id IS NULL THEN NULL
         WHEN t.trip_id = min(t.trip_id) OVER (PARTITION BY t.load_id) THEN l.revenue ELSE 0 END AS revenue,
    CASE WHEN l.load_id IS NULL THEN NULL
         WHEN t.trip_id = min(t.trip_id) OVER (PARTITION BY t.load_id) THEN l.fuel_surcharge ELSE 0 END AS fuel_surcharge,
    CASE WHEN l.load_id IS NULL THEN NULL
         WHEN t.trip_id = min(t.trip_id) OVER (PARTITION BY t.load_id) THEN l.accessorial_charges ELSE 0 END AS accessorial_charges
  FROM s_trips t LEFT JOIN s_loads l ON t.load_id = l.load_id)
"""
