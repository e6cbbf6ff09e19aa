"""Data-quality rules and suites.

A ``Rule`` is either a row rule, a boolean column that is true for an offending
row, or a group rule, which groups rows and flags groups. The ``check_*``
builders return rules; ``offending_rows`` applies a row rule as a filter, and
``run_suite`` reports every rule of a table at once: all row rules are counted
by a single aggregate over one scan, and each group rule adds one aggregate
keyed on its columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.text import blank, rtrim_length, unclean

COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"
VALIDITY = "validity"
CONSISTENCY = "consistency"
RANGE = "range"


@dataclass(frozen=True)
class Rule:
    name: str
    dimension: str
    predicate: Column | None = None  # row rule: true for an offending row
    group_by: tuple[str, ...] = ()  # group rule: the grouping columns
    distinct_of: str | None = None  # group rule: count distinct non-NULL values of this column
    where: Column | None = None  # group rule: rows that take part

    @property
    def is_group(self) -> bool:
        return bool(self.group_by)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _flag(cond: Column) -> Column:
    """A predicate whose unknown result counts as a pass."""
    return F.coalesce(cond, F.lit(False))


# Row rules --------------------------------------------------------------------------------

def check_not_null(name, dimension, col) -> Rule:
    return Rule(name, dimension, _c(col).isNull())


def check_not_blank(name, dimension, col) -> Rule:
    return Rule(name, dimension, blank(col))


def check_trimmed(name, dimension, col, compat: bool = False) -> Rule:
    """Non-NULL text with a leading or trailing space.

    With ``compat``, comparison ignores trailing spaces, as the source system's
    string equality does, so only leading spaces are flagged.
    """
    c = _c(col)
    return Rule(name, dimension, _flag((F.rtrim(c) if compat else c) != F.trim(c)))


def check_clean_text(name, dimension, col) -> Rule:
    """NULL, empty, all spaces, or untrimmed text."""
    return Rule(name, dimension, unclean(col))


def check_fixed_length(name, dimension, col, n: int) -> Rule:
    """Blank identifier, or a length without trailing spaces other than n."""
    return Rule(name, dimension, blank(col) | _flag(rtrim_length(col) != n))


def check_city_state(name, dimension, city, state, compat: bool = False) -> Rule:
    """Unclean city, NULL state, or a state whose length is not 2.

    With ``compat``, a NULL state passes, as in the source system's check.
    """
    bad_state = _flag(rtrim_length(state) != 2)
    if not compat:
        bad_state = bad_state | _c(state).isNull()
    return Rule(name, dimension, unclean(city) | bad_state)


def check_date_order(name, dimension, start, end) -> Rule:
    """NULL start, or an end on or before the start; a NULL end passes."""
    return Rule(name, dimension, _c(start).isNull() | _flag(_c(end) <= _c(start)))


def check_date_present(name, dimension, col, placeholder=dt.date(1900, 1, 1)) -> Rule:
    return Rule(name, dimension, _c(col).isNull() | _flag(_c(col) == F.lit(placeholder)))


def check_not_future(name, dimension, col, as_of: dt.date) -> Rule:
    return Rule(name, dimension, _flag(_c(col) > F.lit(as_of)))


def check_not_before(name, dimension, col, floor: dt.date) -> Rule:
    return Rule(name, dimension, _flag(_c(col) < F.lit(floor)))


def check_allowed_values(name, dimension, col, values: Sequence) -> Rule:
    """A non-NULL value outside the list."""
    return Rule(name, dimension, _flag(~_c(col).isin(*values)))


def check_not_zero(name, dimension, col) -> Rule:
    return Rule(name, dimension, _flag(_c(col) == 0))


def check_in_range(name, dimension, col, lo: float, hi: float, compat: bool = False) -> Rule:
    """NULL, NaN, or outside the inclusive bounds.

    With ``compat``, 0 is flagged too: the source system compared the number
    with an empty string, which converts to 0.
    """
    c = _c(col)
    bad = c.isNull() | F.isnan(c) | _flag(~c.between(lo, hi))
    return Rule(name, dimension, bad | _flag(c == 0) if compat else bad)


def check_zero_coordinates(name, dimension, lat, lon) -> Rule:
    return Rule(name, dimension, _flag((_c(lat) == 0) & (_c(lon) == 0)))


def check_non_negative(name, dimension, col) -> Rule:
    return Rule(name, dimension, _flag(_c(col) < 0))


# Group rules ------------------------------------------------------------------------------

def check_unique(name, dimension, cols: str | Sequence[str]) -> Rule:
    """Values (NULLs as one value) held by more than one row, compared exactly."""
    cols = (cols,) if isinstance(cols, str) else tuple(cols)
    return Rule(name, dimension, group_by=cols)


# Collation under which text compares ignoring case and trailing spaces.
LENIENT_COLLATION = "UTF8_LCASE_RTRIM"


def lenient(df: DataFrame) -> DataFrame:
    """Text columns re-collated to compare ignoring case and trailing spaces.

    Rules run on this frame reproduce the source system's default collation,
    where 'a', 'A' and 'a ' are one value.
    """
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select(*[F.collate(F.col(c), LENIENT_COLLATION).alias(c) if c in text else F.col(c)
                       for c in df.columns])


def check_one_id_per_name(name, dimension, name_col: str, id_col: str) -> Rule:
    """Non-NULL names held by two or more distinct non-NULL ids."""
    return Rule(name, dimension, group_by=(name_col,), distinct_of=id_col,
                where=F.col(name_col).isNotNull())


# Application ------------------------------------------------------------------------------

def offending_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """The rows a row rule flags, or the groups a group rule flags."""
    if not rule.is_group:
        return df.where(rule.predicate)
    return offending_groups(df, rule)


def offending_groups(df: DataFrame, rule: Rule) -> DataFrame:
    src = df if rule.where is None else df.where(rule.where)
    if rule.distinct_of:
        return (src.groupBy(*rule.group_by)
                .agg(F.count_distinct(rule.distinct_of).alias("distinct_ids"))
                .where(F.col("distinct_ids") > 1))
    return (src.groupBy(*rule.group_by).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def _group_violations(df: DataFrame, rule: Rule) -> DataFrame:
    if rule.distinct_of:
        # Rows outside the rule still count toward total_rows, so group them all.
        inside = F.lit(True) if rule.where is None else F.coalesce(rule.where, F.lit(False))
        per_group = (df.groupBy(*rule.group_by, inside.alias("_in"))
                     .agg(F.count_distinct(rule.distinct_of).alias("_ids"),
                          F.count(F.lit(1)).alias("_n")))
        bad = F.col("_in") & (F.col("_ids") > 1)
    else:
        per_group = df.groupBy(*rule.group_by).agg(F.count(F.lit(1)).alias("_n"))
        bad = F.col("_n") > 1
    return per_group.agg(F.count_if(bad).alias("violations"),
                         F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"))


def run_suite(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One report row per rule: check, dimension, violations, total_rows, passed.

    Row rules count offending rows, repeats included; group rules count
    offending groups. An empty table reports zero violations.
    """
    row_rules = [r for r in rules if not r.is_group]
    frames = []
    if row_rules:
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                        *[F.count_if(r.predicate).alias(f"v{i}") for i, r in enumerate(row_rules)])
        frames.append(counts.select(
            F.inline(F.array(*[F.struct(F.lit(r.name).alias("check"),
                                        F.lit(r.dimension).alias("dimension"),
                                        F.col(f"v{i}").alias("violations"))
                               for i, r in enumerate(row_rules)])),
            "total_rows"))
    for r in rules:
        if r.is_group:
            frames.append(_group_violations(df, r).select(
                F.lit(r.name).alias("check"), F.lit(r.dimension).alias("dimension"),
                "violations", "total_rows"))
    report = reduce(DataFrame.unionByName, frames)
    order = F.array(*[F.lit(r.name) for r in rules])
    return (report.select("check", "dimension", F.col("violations").cast("bigint"),
                          F.col("total_rows").cast("bigint"),
                          (F.col("violations") == 0).alias("passed"))
            .orderBy(F.array_position(order, F.col("check"))))


# Rules by column type ---------------------------------------------------------------------

EARLIEST_DAY = dt.date(2000, 1, 1)


def column_rules(schema: T.StructType, as_of: dt.date) -> list[Rule]:
    """The checks that a column's name and type call for, named ``<column>.<check>``.

    Ids and dates must be present, the first column unique, numbers not negative, other text
    clean, and dates from 2000 to ``as_of``.
    """
    rules = [check_unique(f"{schema[0].name}.unique", UNIQUENESS, schema[0].name)]
    for f in schema.fields:
        name, kind = f.name, f.dataType
        if name.endswith(("_id", "_date")) or name == "scheduled_datetime":
            rules.append(check_not_null(f"{name}.not_null", COMPLETENESS, name))
        if isinstance(kind, T.NumericType):
            rules.append(check_non_negative(f"{name}.not_negative", VALIDITY, name))
        elif isinstance(kind, T.StringType) and not name.endswith("_id"):
            rules.append(check_clean_text(f"{name}.clean", CONSISTENCY, name))
        elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            day = F.to_date(name)
            rules.append(Rule(f"{name}.date_range", RANGE, _flag((day < F.lit(EARLIEST_DAY)) | (day > F.lit(as_of)))))
    return rules


def quality_by_column(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """One report row per table, column and check that applies to it."""
    reports = []
    for table, df in tables.items():
        parts = F.split("check", r"\.")
        reports.append(run_suite(df, column_rules(df.schema, as_of)).select(
            F.lit(table).alias("table_name"), parts[0].alias("column_name"), parts[1].alias("check"),
            "dimension", "violations", "total_rows", "passed"))
    return reduce(DataFrame.unionByName, reports)


# Suites -----------------------------------------------------------------------------------

def driver_rules() -> list[Rule]:
    return [
        check_unique("driver_id_unique", UNIQUENESS, "driver_id"),
        check_not_null("driver_id_not_null", COMPLETENESS, "driver_id"),
        check_clean_text("first_name_clean", CONSISTENCY, "first_name"),
        check_clean_text("last_name_clean", CONSISTENCY, "last_name"),
        check_clean_text("license_number_clean", CONSISTENCY, "license_number"),
        check_clean_text("license_state_clean", CONSISTENCY, "license_state"),
        check_date_order("hire_before_termination", VALIDITY, "hire_date", "termination_date"),
        check_not_null("date_of_birth_not_null", COMPLETENESS, "date_of_birth"),
        check_not_zero("years_experience_not_zero", VALIDITY, "years_experience"),
    ]


# Credit terms, in days, that the customer master allows.
ALLOWED_CREDIT_TERMS = (0, 15, 30, 45, 60, 90)
EARLIEST_CONTRACT = dt.date(2000, 1, 1)


def customer_rules(as_of: dt.date, compat: bool = False) -> list[Rule]:
    return [
        check_not_null("customer_id_not_null", COMPLETENESS, "customer_id"),
        check_unique("customer_id_unique", UNIQUENESS, "customer_id"),
        check_trimmed("customer_name_trimmed", CONSISTENCY, "customer_name", compat),
        check_one_id_per_name("customer_name_one_id", UNIQUENESS, "customer_name", "customer_id"),
        check_clean_text("customer_type_clean", CONSISTENCY, "customer_type"),
        check_clean_text("primary_freight_type_clean", CONSISTENCY, "primary_freight_type"),
        check_clean_text("account_status_clean", CONSISTENCY, "account_status"),
        check_not_null("credit_terms_not_null", COMPLETENESS, "credit_terms_days"),
        check_allowed_values("credit_terms_allowed", VALIDITY, "credit_terms_days",
                             ALLOWED_CREDIT_TERMS),
        check_date_present("contract_start_present", COMPLETENESS, "contract_start_date"),
        check_not_future("contract_start_not_future", RANGE, "contract_start_date", as_of),
        check_not_before("contract_start_not_before_2000", RANGE, "contract_start_date",
                         EARLIEST_CONTRACT),
        check_not_null("revenue_potential_not_null", COMPLETENESS, "annual_revenue_potential"),
    ]


FACILITY_ID_LENGTH = 8


def facility_rules(compat: bool = False) -> list[Rule]:
    return [
        check_fixed_length("facility_id_format", VALIDITY, "facility_id", FACILITY_ID_LENGTH),
        check_clean_text("facility_name_clean", CONSISTENCY, "facility_name"),
        check_clean_text("city_clean", CONSISTENCY, "city"),
        check_not_blank("facility_type_not_blank", COMPLETENESS, "facility_type"),
        check_city_state("city_state_valid", VALIDITY, "city", "state", compat),
        check_in_range("latitude_range", RANGE, "latitude", -90.0, 90.0, compat),
        check_in_range("longitude_range", RANGE, "longitude", -180.0, 180.0, compat),
        check_zero_coordinates("zero_coordinates", VALIDITY, "latitude", "longitude"),
        check_unique("duplicate_coordinates", UNIQUENESS, ("latitude", "longitude")),
        check_unique("duplicate_names", UNIQUENESS, "facility_name"),
    ]


def quality_drivers(df: DataFrame, compat: bool = False) -> DataFrame:
    return run_suite(lenient(df) if compat else df, driver_rules())


def quality_customers(df: DataFrame, as_of: dt.date, compat: bool = False) -> DataFrame:
    """The customer suite; ``compat`` reproduces the source system's comparisons literally."""
    return run_suite(lenient(df) if compat else df, customer_rules(as_of, compat))


def quality_facilities(df: DataFrame, compat: bool = False) -> DataFrame:
    return run_suite(lenient(df) if compat else df, facility_rules(compat))
