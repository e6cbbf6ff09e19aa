"""Near-duplicate documents by MinHash, with sequential Bayesian verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import Words, batch_words, mix, owners, parts, stretch_hashes, window_starts
from fleetlake.operators.components import connected_components
from fleetlake.session import shared_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Signature values compared at a time, and the chance of a true link at which a pair is given up.
BATCH = 32
MISS_PROBABILITY = 1e-6
#: Shingles compared in one task; a document counts as at least ``LEAST_WEIGHT``.
PACK_WEIGHT, LEAST_WEIGHT = 1_000_000, 250

_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFTS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)[:, None]
FEATURES = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary, bands array<bigint>"


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Distinct shingle hashes of each text; a text of fewer words is one shingle as a whole."""
    starts = window_starts(words.counts, SHINGLE_WORDS)
    hashes = stretch_hashes(words.hashes, starts, starts + SHINGLE_WORDS)
    cuts = np.cumsum(np.bincount(owners(words.counts)[starts], minlength=len(words.counts)))
    sets = [np.unique(h) for h in np.split(hashes, cuts)[:-1]]
    ends = np.cumsum(words.counts)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = stretch_hashes(words.hashes, ends[short] - words.counts[short], ends[short])
    for i, h in zip(short.tolist(), whole, strict=True):
        sets[i] = np.array([h])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 1 << 14):
        part = (shingles[at:at + (1 << 14)] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (part * _FACTORS + _SHIFTS).min(axis=1), out=low)
    return low


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole[p] for whole in batches for p in parts(whole["text"])):
        sets = shingle_sets(batch_words(batch["text"], lower=True))
        full = np.array([signature(s) if len(s) else np.zeros(HASHES, np.uint32) for s in sets],
                        np.uint32).reshape(-1, HASHES)
        salt = np.arange(1, HASHES + 1, dtype=np.uint64)
        keys = mix(mix(full.astype(np.uint64) + (salt << np.uint64(32))).reshape(-1, BANDS, ROWS).sum(axis=2))
        with np.errstate(over="ignore"):
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for f in (lambda s: s, lambda s: mix(s * np.uint64(3)))]
        short = (mix(full.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
            pa.array([row.tobytes() for row in short], pa.binary()),
            pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])


@cache
def least_matches() -> tuple[int, ...]:
    """Matches needed after each batch of compared values, by the posterior of the similarity.

    With every similarity equally likely at first, a pair is given up once the similarity
    reaches the limit with less than ``MISS_PROBABILITY``. Two different values agree in their
    stored byte by chance in one case of 256.
    """
    similar = (np.arange(2000) + 0.5) / 2000
    agree = similar + (1 - similar) / 256
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(agree) + (n - m) * np.log1p(-agree)
        weight = np.exp(logs - logs.max(axis=1, keepdims=True))
        above = weight[:, similar >= MIN_PERCENT / 100].sum(axis=1) / weight.sum(axis=1)
        needed.append(int(np.argmax(above >= MISS_PROBABILITY)))
    return tuple(needed)


def _candidates(signatures: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each document, the later ones that no batch of signature values rules out."""
    needed, n = least_matches(), len(signatures)
    for first in range(0, n, 64):
        rows = signatures[first:first + 64]
        same = np.zeros((len(rows), n - first), np.int16)
        for k in range(BATCH):
            same += rows[:, k, None] == signatures[None, first:, k]
        a, b = np.nonzero(same >= needed[0])
        a, b, same = a[b > a], b[b > a], same[a, b][b > a]
        for step, least in enumerate(needed[1:], 1):
            part = slice(step * BATCH, (step + 1) * BATCH)
            same = same + (rows[a, part] == signatures[first + b, part]).sum(axis=1)
            a, b, same = (x[same >= least] for x in (a, b, same))
        for i in np.unique(a).tolist():
            yield first + i, first + b[a == i]


def _links(rows: pa.Table) -> pa.Table:
    """Links that connect a pack's documents just as all its links would."""
    sets = shingle_sets(batch_words(rows["text"], lower=True))
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    here, group, links = np.zeros(len(shingles), bool), np.arange(len(sets)), []
    for a, others in _candidates(signatures):
        others = others[group[others] != group[a]]
        if not len(others):
            continue
        mine = codes[ends[a] - sizes[a]:ends[a]]
        here[mine] = True
        common = np.array([np.count_nonzero(here[codes[ends[b] - sizes[b]:ends[b]]]) for b in others])
        here[mine] = False
        for b in others[100 * common >= MIN_PERCENT * (sizes[a] + sizes[others] - common)].tolist():
            if group[b] != group[a]:
                group[group == group[b]] = group[a]
                links.append((a, b))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    ids = rows["doc_id"]
    return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})


def _packs(documents: DataFrame) -> DataFrame:
    """(pack, doc_id, signature): sets of documents of bounded size to compare with each other.

    Documents that share a band also share the band's least document, their center. The members
    of small centers are packed together; those of large ones are cut into parts, with a pack
    for every two parts, so every two members meet in some pack.
    """
    rows = documents.select("doc_id", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight"),
                            F.explode("bands").alias("band"))
    centers = (rows.groupBy("band").agg(F.min("doc_id").alias("center"), F.count("*").alias("_members"))
               .where("_members > 1").drop("_members"))
    members = shared_table(rows.join(centers, "band").select("center", "doc_id", "weight").distinct(), "near-members")
    sizes = (members.groupBy("center").agg(F.sum("weight").alias("_all"))
             .withColumn("parts", F.ceil(F.col("_all") / PACK_WEIGHT)))
    small = sizes.where("parts = 1").agg(F.sum("_all")).first()[0] or 0
    part, other = F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.col("_other")
    return (members.join(sizes, "center")
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("doc_id", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("center"), F.lit(ceil(small / PACK_WEIGHT) or 1)))
                    .otherwise(F.xxhash64("center", F.least(part, other), F.greatest(part, other))).alias("pack"))
            .distinct())


def near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: (doc_id, n_shingles, component_id, kept).

    Two documents are linked if they share 75% of the distinct five-word shingles of both, A-Z
    lower-cased. ``component_id`` is the least id that links lead to, and only that document is
    kept. Equal sets are joined first. Of the others, pairs with an equal signature band are
    candidates (a pair at the limit is missed with a probability of 5 in a million), batches of
    signature values rule most of them out, and the rest is compared on full sets.

    Documents without words, and those without an id, are linked with nothing and kept. Rows
    that repeat an id count as one document. Ids must be whole numbers.
    """
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    features = shared_table(slim.mapInArrow(_features, FEATURES), "near-features")
    sets = features.where("n_shingles > 0 and doc_id is not null")
    distinct = (sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")))
    firsts = (sets.join(distinct.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id")
              .dropDuplicates(["doc_id", "set_a", "set_b"]))
    # Packed documents grow with the table, so the texts meet them in a shuffle at every size.
    packed = (_packs(firsts).join(slim.hint("merge"), "doc_id")
              .join(features.select("doc_id", "signature"), "doc_id"))
    links = packed.groupBy("pack").applyInArrow(_links, "a bigint, b bigint")
    same = sets.join(distinct, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links.union(same.where("a != b")))
    return (features.select("doc_id", "n_shingles")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", "kept"))


def drop_near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without those that have a kept near duplicate; all columns stay."""
    judged = near_duplicates(docs, text=text, doc_id=doc_id)
    gone = judged.where("not kept").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(gone, doc_id, "left_anti")
