"""Passages that earlier documents already hold, found by their windows of 13 words."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.llm.blocks import all_replies, document_blocks, look_up
from fleetlake.llm.words import Words, batch_words, owners, stretch_hashes, window_starts

MIN_FACTOR = 13
RESULT = ("doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
          "factors array<struct<start: bigint, words: bigint>>")


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starting places and hashes of all windows of the least factor length."""
    starts = window_starts(words.counts, MIN_FACTOR)
    return starts, stretch_hashes(words.hashes, starts, starts + MIN_FACTOR)


def remove_repeated_passages(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: (doc_id, n_words, n_removed, kept_text, factors).

    Documents in order of their ids form reference blocks, each indexed by the hashes of its
    13-word windows. Every window of a document is looked up in the index of every earlier block
    and the earlier documents of its own. The words of all windows found are removed, and the words
    left are joined by single spaces. A factor is a run of removed words; it may span passages of
    several earlier documents.

    Only documents with a smaller id count as earlier, so repeated rows of one id don't remove each
    other. Documents without an id are the earliest for nobody: they neither lose words nor cause
    losses. A NULL or empty text has no words. Ids must be whole numbers.
    """
    blocks, slices = document_blocks(docs, text=text, doc_id=doc_id)

    def ask(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        named = rows.filter(rows["doc_id"].is_valid())
        hashes = np.unique(_windows(batch_words(named["text"]))[1])
        return hashes, np.zeros(len(hashes), np.uint8)

    def seen_earlier(hashes: np.ndarray, block: np.ndarray, _: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes, kind="stable")  # entries come by block, so the first of equals is the earliest
        ranked, seen = hashes[order], np.zeros(len(hashes), np.uint8)
        seen[order[1:]] = ranked[1:] == ranked[:-1]
        return seen

    def parse(rows: pa.Table, replies: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        ids, texts = rows["doc_id"], rows["text"].to_pylist()
        words = batch_words(rows["text"])
        named = ids.is_valid().to_numpy()
        number = ids.fill_null(0).to_numpy()
        starts, hashes = _windows(words)
        owner = owners(words.counts)[starts]
        starts, hashes, owner = (x[named[owner]] for x in (starts, hashes, owner))
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        earlier_here = number[owner][first][place] < number[owner]
        indexed = starts[(all_replies(replies, np.uint8)[place] > 0) | earlier_here]

        steps = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(steps, indexed, 1)
        np.add.at(steps, indexed + MIN_FACTOR, -1)
        covered = np.cumsum(steps)[:-1] > 0
        ends = np.cumsum(words.counts)
        kept, removed, factors = [], [], []
        for text_, end, n in zip(texts, ends.tolist(), words.counts.tolist(), strict=True):
            mask = covered[end - n:end]
            pieces = (text_ or "").encode().split()
            edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).tolist()
            factors.append([{"start": a, "words": b - a} for a, b in edges])
            removed.append(int(mask.sum()))
            kept.append(b" ".join(compress(pieces, ~mask) if edges else pieces).decode())
        return pa.table({
            "doc_id": ids.cast(pa.int64()), "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string()),
            "factors": pa.array(factors, pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())])))})

    replies = look_up(blocks, slices, ask, seen_earlier, np.uint8, np.uint8)
    return blocks.groupBy("_block").cogroup(replies.groupBy("_block")).applyInArrow(parse, RESULT)
