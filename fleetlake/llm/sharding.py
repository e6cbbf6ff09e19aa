"""Shards of nearly equal size, by sampled splitters."""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.ranges import range_index, sampled_splitters

ROW_OVERHEAD = 16
RANGES_PER_SHARD = 16
#: Equal texts stay in one shard up to this part of a shard's bytes.
WHOLE_GROUP_SHARE = 0.1


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (NULL: none) plus a fixed overhead for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def shard_documents(docs: DataFrame, shards: int, *, text: str = "text", doc_id: str = "doc_id",
                    ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to every document.

    Documents are ordered by the hash of their text, so equal texts lie side by side.
    Size-weighted samples give splitters for many small ranges of that order; a range
    filled by one text is subdivided by document. Exact bytes per range then place every
    document at its distance from the start of the order, and a shard is an equal stretch
    of that distance. Shards differ by about one document or one group of equal texts;
    groups over ``WHOLE_GROUP_SHARE`` of a shard may be cut. ``slot`` counts a shard's
    documents from 0 without gaps.

    A NULL text has no bytes and a NULL checksum. Repeated rows each get a slot. Columns
    of the input named like the added ones are replaced. An empty table stays empty.
    """
    ranges = shards * ranges_per_shard
    source = F.col(text)
    keyed = docs.withColumns({
        "size": document_bytes(source), "text_crc32": F.crc32(source.cast("binary")),
        "_key": F.xxhash64(source), "_row": F.xxhash64(F.col(doc_id), F.lit(1))})
    total = keyed.agg(F.sum("size")).first()[0] or 0
    bounds = sampled_splitters(keyed, F.col("_key"), F.col("size"), total, ranges)
    keyed = keyed.withColumn("_range", range_index(F.col("_key"), bounds))

    found = (keyed.groupBy("_range")
             .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                  (F.min("_key") == F.max("_key")).alias("one_text")).collect())
    rows = sum(r["rows"] for r in found)
    parts = {r["_range"]: ceil(max(r["bytes"] * ranges / total, r["rows"] * ranges / rows))
             for r in found if r["one_text"]}
    parts = {k: n for k, n in parts.items() if n > 1}
    keyed = keyed.withColumn("_part", _part(parts))

    units = sorted((r["_range"], r["_part"], r["bytes"], r["rows"]) for r in
                   keyed.groupBy("_range", "_part")
                   .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
    starts = zip(accumulate((u[2] for u in units), initial=0),
                 accumulate((u[3] for u in units), initial=0), strict=True)
    offsets = docs.sparkSession.createDataFrame(
        [(u[0], u[1], b, n) for u, (b, n) in zip(units, starts, strict=False)],
        "_range int, _part int, _bytes_before long, _rows_before long")

    unit = Window.partitionBy("_range", "_part").orderBy("_key", "_row", doc_id)
    same_text = Window.partitionBy("_range", "_part", "_key")
    upto = F.sum("size").over(unit.rowsBetween(Window.unboundedPreceding, 0))
    placed = (keyed.withColumns({"_upto": upto, "_nth": F.row_number().over(unit) - 1})
              .withColumns({"_group": F.sum("size").over(same_text),
                            "_group_end": F.max("_upto").over(same_text)})
              .join(F.broadcast(offsets), ["_range", "_part"]))
    share = max(total, 1) / shards
    middle = F.when(F.col("_group") <= WHOLE_GROUP_SHARE * share,
                    F.col("_group_end") - F.col("_group") / 2).otherwise(F.col("_upto") - F.col("size") / 2)
    placed = placed.withColumns({
        "shard": F.least(F.lit(shards - 1), F.floor((F.col("_bytes_before") + middle) / share)).cast("int"),
        "_at": F.col("_rows_before") + F.col("_nth")})
    firsts = placed.groupBy(F.col("shard").alias("_shard")).agg(F.min("_at").alias("_first"))
    return (placed.join(F.broadcast(firsts), F.col("shard") == F.col("_shard"))
            .withColumn("slot", F.col("_at") - F.col("_first"))
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


ADDED = ("size", "text_crc32", "shard", "slot")


def _part(parts: dict[int, int]) -> Column:
    """The subdivision of a row within its range; ranges not named have one."""
    if not parts:
        return F.lit(0)
    counts = F.expr(f"map({', '.join(f'{k}, {n}' for k, n in sorted(parts.items()))})")
    return F.pmod("_row", F.coalesce(F.try_element_at(counts, F.col("_range")), F.lit(1))).cast("int")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each with its documents in slot order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
