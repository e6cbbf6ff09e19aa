"""A table's rows with the periods in which they held, kept from successive published versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.ingest import full_refresh
from fleetlake.sources.versions import read_published


class OlderVersionError(ValueError):
    """Raised for a version dated before the newest one that the history holds."""


def merge_version(history: DataFrame | None, version: DataFrame, key: str, published_on: dt.date) -> DataFrame:
    """The history with one more version: (columns of the version, valid_from, valid_to, is_current).

    A key's open row stays if the version has it unchanged, NULL being equal to NULL. Otherwise it ends
    on ``published_on``, and the version's own row starts there. What an earlier merge of the same date
    did is undone first, so merging a version again changes nothing, and a corrected one replaces it.
    """
    day, columns = F.lit(published_on).cast("date"), version.columns
    none = F.lit(None).cast("date")
    if history is None:
        return version.select("*", day.alias("valid_from"), none.alias("valid_to"), F.lit(True).alias("is_current"))
    before = history.where(F.col("valid_from") < day).withColumn(
        "valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    closed, open_ = before.where("valid_to is not null"), before.where("valid_to is null")
    old = open_.select(F.col(key).alias("_key"), F.struct(*columns).alias("old"), "valid_from")
    new = version.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("new"))
    met = old.join(new, F.col("_key") == F.col("_new_key"), "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    period = "struct<row: struct<{}>, valid_from: date, valid_to: date>".format(
        ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in version.schema))

    def held(row: str, start, end):
        return F.struct(F.col(row).alias("row"), start.alias("valid_from"), end.alias("valid_to")).cast(period)

    periods = F.when(same, F.array(held("old", F.col("valid_from"), none))).otherwise(F.filter(F.array(
        F.when(F.col("old").isNotNull(), held("old", F.col("valid_from"), day)),
        F.when(F.col("new").isNotNull(), held("new", day, none))), lambda p: p.isNotNull()))
    merged = met.select(F.inline(periods)).select("row.*", "valid_from", "valid_to")
    return (closed.select(*columns, "valid_from", "valid_to").unionByName(merged)
            .withColumn("is_current", F.col("valid_to").isNull()))


def publish_history(version: DataFrame, key: str, published_on: dt.date, target: str) -> DataFrame:
    """Merge a version into the stored history and return it; the old one stays until the new one is complete."""
    history = read_published(version.sparkSession, target)
    if history is not None:
        newest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if newest and newest > published_on:
            raise OlderVersionError(f"the history already holds a version of {newest}, after {published_on}")
    full_refresh(merge_version(history, version, key, published_on), target)
    return read_published(version.sparkSession, target)
