"""Blocks of documents that look up an index spread over the cluster.

Documents are grouped into blocks of bounded size, in order of their ids. Each block asks
about its distinct word or window hashes, cut into slices of the hash range; a slice answers
all blocks. A hash that is everywhere costs one entry per block, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.ranges import range_index, sampled_splitters

BLOCK_BYTES = 4 << 20
SLICE_BYTES = 16 << 20

#: Given a block's rows: its distinct hashes in rising order, and a number for each.
Ask = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
#: Given the hashes, block numbers and numbers of all entries of a slice: an answer for each entry.
Answer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Report(NamedTuple):
    """What a slice tells besides its answers: ``make`` gets the hashes, numbers and answers of all entries."""

    kind: pa.DataType
    ddl: str
    make: Callable[[np.ndarray, np.ndarray, np.ndarray], dict | None]


NO_REPORT = Report(pa.int8(), "tinyint", lambda hashes, numbers, replies: None)


def document_blocks(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> tuple[DataFrame, int]:
    """(doc_id, text, _block) of all documents, and a fitting number of slices.

    Blocks rise with doc_id and hold all rows of one id; documents without an id are spread over
    all blocks by their text.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    total = slim.agg(F.sum(size)).first()[0] or 0
    ranges = ceil(total / BLOCK_BYTES) or 1
    bounds = sampled_splitters(slim, F.col("doc_id"), size, total, ranges)
    block = (F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(ranges)))
             .otherwise(range_index(F.col("doc_id"), bounds)))
    return slim.withColumn("_block", block.cast("int")), ceil(total / SLICE_BYTES) or 1


def cut_slices(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Where each slice of the hash range starts among the sorted hashes, and the end."""
    edges = np.array([(i << 64) // slices for i in range(slices)], np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which shuffles compress better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpacked(data: bytes, kind: np.dtype | type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def look_up(blocks: DataFrame, slices: int, ask: Ask, answer: Answer, asked: type, answered: type,
            report: Report = NO_REPORT) -> DataFrame:
    """(_block, slice, replies, report): the answers to each block, in the order of its hashes.

    One row of each slice has its report, the others NULL.
    """
    def asking(rows: pa.Table) -> pa.Table:
        hashes, numbers = ask(rows)
        cuts = cut_slices(hashes, slices)
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        return pa.table({
            "slice": pa.array([i for i, _, _ in parts], pa.int32()),
            "_block": pa.array([rows["_block"][0].as_py()] * len(parts), pa.int32()),
            "hashes": pa.array([_packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
            "numbers": pa.array([_packed(numbers[a:b].astype(asked)) for _, a, b in parts], pa.binary())})

    def answering(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_block")
        found = [np.cumsum(_unpacked(h, np.uint64)) for h in rows["hashes"].to_pylist()]
        numbers = np.concatenate([_unpacked(n, asked) for n in rows["numbers"].to_pylist()])
        block = np.repeat(rows["_block"].to_numpy(), [len(f) for f in found])
        hashes = np.concatenate(found)
        replies = answer(hashes, block, numbers).astype(answered)
        ends = np.cumsum([len(f) for f in found])[:-1]
        return pa.table({"_block": rows["_block"], "slice": rows["slice"],
                         "replies": pa.array([_packed(r) for r in np.split(replies, ends)], pa.binary()),
                         "report": pa.array([report.make(hashes, numbers, replies)] + [None] * (len(found) - 1), report.kind)})

    questions = blocks.groupBy("_block").applyInArrow(asking, "slice int, _block int, hashes binary, numbers binary")
    return questions.groupBy("slice").applyInArrow(
        answering, f"_block int, slice int, replies binary, report {report.ddl}")


def all_replies(rows: pa.Table, answered: type) -> np.ndarray:
    """The answers to one block, in the order of its sorted hashes."""
    parts = [_unpacked(r, answered) for r in rows.sort_by("slice")["replies"].to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, answered)
