"""Documents drawn by how much they resemble a target text collection.

A document's weight says how much likelier its word runs are in the target than in the
documents, by counts in hashed buckets. Weighted documents are then drawn without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import shared_table

#: Lower-cases A-Z and blanks every ASCII character but letters and digits; other characters stay.
SEPARATE = bytes(b if chr(b).isalnum() or b > 127 else 0x20 for b in bytes(range(256)).lower())
CHUNK_BYTES = 1 << 20


class Features(NamedTuple):
    """What counts as a feature: runs of up to ``longest`` words, in so many buckets."""

    longest: int = 1
    buckets: int = 10_000

    def count(self, text: str | None) -> tuple[int, dict[int, int]]:
        """The number of words of a text and how often it has a feature of each bucket."""
        words, checksums, carried = 0, Counter(), []
        for part in _word_parts((text or "").encode().translate(SEPARATE)):
            words += len(part)
            every = carried + part
            sums = [crc32(w) for w in every]
            for n in range(1, self.longest + 1):
                checksums.update(sums[max(0, len(carried) - n + 1):])
                # A longer run's checksum goes on from that of the run without its last word.
                sums = [crc32(w, crc32(b" ", s)) for s, w in zip(sums, every[n:], strict=False)]
            carried = every[len(every) - self.longest + 1:] if len(every) >= self.longest else every
        found: dict[int, int] = {}
        for checksum, n in checksums.items():
            found[checksum % self.buckets] = found.get(checksum % self.buckets, 0) + n
        return words, found


def _word_parts(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall in each bucket; every task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = features.count(text.as_py())[1]
                total[list(found)] += np.fromiter(found.values(), np.int64, len(found))
        buckets = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(total[buckets])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(features.buckets, np.int64)
    for r in found.collect():  # one row for each bucket at most
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of a bucket's shares in the target and in the source, one added to all counts."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return [math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)]


def weighed_words(text: Column, gains: list[int], features: Features) -> Column:
    """(n_words, n_features, weight) of each text: the weight adds up the gains of its features."""
    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for i, t in enumerate(texts):
            words, found = features.count(t.as_py())
            rows[i] = words, sum(found.values()), sum(gains[b] * n for b, n in found.items())
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["n_words", "n_features", "weight"])

    return weigh(text)


def luck(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 10, min_words: int = 20, seed: int = 2024,
             features: Features = Features(), text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: (doc_id, n_features, weight, score, rank).

    A document's score is its weight plus luck, so the highest scores are a draw without
    replacement with odds that follow the weights. Of the documents with ``min_words`` words, the
    best ``percent`` (rounded down) are drawn and ranked from 1, ties by id; others have no rank.

    A NULL or empty text has no features and a weight of 0. Repeated rows are documents of their own
    and documents without an id rank last among ties. Without a target text, frequent words lose most.
    """
    slim, wanted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), target.select(F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(slim, features), bucket_counts(wanted, features))
    weighed = (slim.select("doc_id", weighed_words(F.col("text"), gains, features).alias("found")).select("doc_id", "found.*")
               .withColumns({"score": F.col("weight") + luck(F.col("doc_id"), seed), "enters": F.col("n_words") >= min_words}))
    # In the written order, a row's rank is its place in its part after the rows of all parts before.
    ordered = shared_table(
        shared_table(weighed, "weighed").orderBy(F.desc("enters"), F.desc("score"), F.asc_nulls_last("doc_id"))
        .withColumn("place", F.monotonically_increasing_id()), "resampled")
    part = F.shiftright("place", 33)
    sizes = sorted((r["part"], r["n"], r["entering"]) for r in ordered.groupBy(part.alias("part")).agg(
        F.count("*").alias("n"), F.count_if("enters").alias("entering")).collect())
    drawn, before, starts = sum(s[2] for s in sizes) * percent // 100, 0, []
    for number, n, _ in sizes:
        starts.append((number, before))
        before += n
    offsets = docs.sparkSession.createDataFrame(starts, "part bigint, before bigint")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(offsets), "part")
            .withColumn("rank", F.when(rank <= drawn, rank)).select("doc_id", "n_features", "weight", "score", "rank"))
