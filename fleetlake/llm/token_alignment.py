"""How two tokenizers cut the same texts: tokens that cover the same bytes, and how usual each link is.

Texts are cut before spaces, where both tokenizers always start a token. A task aligns each
distinct stretch once, so its work grows with the variety of the words rather than their number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import parts
from fleetlake.session import shared_table

SPACE = "▁"
STRETCH = re.compile(r"(?<=\S)(?= (?!\Z))")
PART_BYTES = 1 << 20
#: Stretches that a task remembers, and their characters.
REMEMBERED, REMEMBERED_CHARACTERS = 400_000, 1 << 24
#: Links of a group that are written one by one.
SHORT_GROUP = 64
PAIR = 32  # bits of the second tokenizer's id in a pair of ids
BLOCK = ("block bigint, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
         "n_links array<bigint>, n_pairs array<bigint>, groups_sha256 array<string>, pair array<int>, links array<bigint>, "
         "held array<struct<ids: bigint, documents: bigint>>")
RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")


class Aligned(NamedTuple):
    """Stretches that both tokenizers spell: tokens by each, groups and pairs of ids, and what these are.

    ``pairs`` holds the linked ids of all stretches in turn, and ``times`` how often each is linked.
    """

    sizes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns a byte-level vocabulary with a SentencePiece vocabulary that falls back to bytes."""

    def __init__(self, byte_level_file: str, pieces_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.a, self.b = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=pieces_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = {c: bytes([b]) for b, c in _byte_letters(pre_tokenizers.ByteLevel.alphabet())}
        self.a_bytes = [b"".join(letters.get(c, c.encode()) for c in self.a.id_to_token(i) or "")
                        for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces must not hold a space after other characters")
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in spelled]) for spelled in (self.a_bytes, self.b_bytes))
        #: Each id in writing, before each of the three signs.
        self.numbers = [b"%d%c" % (i, sign) for i in range(max(len(self.a_bytes), len(pieces))) for sign in b",|;"]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.written: list[bytes] = []
        self.aligned = Aligned(np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def align(self, stretches: set[str]) -> dict[str, int]:
        """The place of each stretch in ``aligned`` and ``written``; -1 if the tokens of one side don't spell it."""
        if len(self.known) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self._forget()
        new = [s for s in stretches if s not in self.known]
        if new:
            self.characters += sum(map(len, new))
            first = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
            # The second vocabulary puts a space in front itself.
            second = self.b.encode([s[1:] for s in new], num_threads=1)
            spell_a, spell_b = self.a_bytes.__getitem__, self.b_bytes.__getitem__
            fits = [b"".join(map(spell_a, a)) == s.encode() == b"".join(map(spell_b, b))
                    for s, a, b in zip(new, first, second, strict=True)]
            places = np.where(fits, len(self.written) + np.cumsum(fits) - 1, -1)
            self.known.update(zip(new, places.tolist(), strict=True))
            self._add(list(compress(first, fits)), list(compress(second, fits)))
        return self.known

    def _add(self, first: list[list[int]], second: list[list[int]]) -> None:
        """Groups and links of stretches that both sides spell; both end at the same byte of each."""
        (a, n_a), (b, n_b) = ((np.fromiter(chain.from_iterable(ids), np.int64), np.array([len(i) for i in ids], np.int64))
                              for ids in (first, second))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        of_a, of_b = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        in_a, in_b = np.bincount(of_a, minlength=len(ends)), np.bincount(of_b, minlength=len(ends))
        upto_a, upto_b = np.cumsum(in_a), np.cumsum(in_b)
        stretch = np.repeat(np.arange(len(n_a)), n_a)
        short = in_a * in_b <= SHORT_GROUP

        partners = np.where(short, in_b, 0)[of_a]
        pairs = np.repeat(a << PAIR, partners) | b[_ranges((upto_b - in_b)[of_a], partners)]
        owner, times = np.repeat(stretch, partners), np.ones(len(pairs), np.int64)
        for g in np.flatnonzero(~short).tolist():  # long groups repeat few ids, so each counts once with its number
            (i, m), (j, n) = (np.unique(ids[upto[g] - size[g]:upto[g]], return_counts=True)
                              for ids, upto, size in ((a, upto_a, in_a), (b, upto_b, in_b)))
            pairs = np.append(pairs, (i[:, None] << PAIR) | j)
            times = np.append(times, m[:, None] * n)
            owner = np.append(owner, np.full(len(i) * len(j), stretch[upto_a[g] - 1]))
        if not short.all():
            order = np.argsort(owner, kind="stable")
            pairs, times, owner = pairs[order], times[order], owner[order]

        # A group in writing: its ids of one side, then those of the other.
        signs = np.empty(len(a) + len(b), np.int64)
        a_at, b_at = np.arange(len(a)) + (upto_b - in_b)[of_a], np.arange(len(b)) + upto_a[of_b]
        signs[a_at], signs[b_at] = 3 * a, 3 * b
        signs[a_at[upto_a - 1]] += 1
        signs[b_at[upto_b - 1]] += 2
        written = [self.numbers[i] for i in signs.tolist()]
        cuts = np.cumsum(n_a + n_b).tolist()
        self.written += [b"".join(written[i:j]) for i, j in zip([0, *cuts], cuts)]

        n_groups, n_pairs = np.bincount(stretch[upto_a - 1], minlength=len(n_a)), np.bincount(owner, minlength=len(n_a))
        new = Aligned(np.stack([n_a, n_b, n_groups, n_pairs], axis=1), pairs, times)
        self.aligned = Aligned(*map(np.concatenate, zip(self.aligned, new, strict=True)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many each, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _byte_letters(alphabet: list[str]) -> Iterator[tuple[int, str]]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from 256 on, in order.
    """
    spare = iter(range(256, 512))
    for byte in range(256):
        yield byte, chr(byte) if chr(byte) in alphabet else chr(next(spare))


def _row(**lists: pa.Array) -> dict[str, pa.Array]:
    """Columns of a single row that holds whole arrays."""
    return {name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for name, values in lists.items()}


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and where each value stands among them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[encoded.indices.to_numpy()]


def _align_part(ids: pa.Array, texts: pa.Array, aligner: Aligner, block: int) -> pa.RecordBatch:
    """One row for a part of the documents: their alignments, and how many of them hold each pair."""
    stretches = [STRETCH.split(" " + t) if t else [] for t in texts.to_pylist()]
    known = aligner.align(set(chain.from_iterable(stretches)))
    places, written = [], []
    for found in stretches:
        own = [known[s] for s in found]
        if -1 in own:
            own = []
        places.append(own)
        written.append(sha256(b"".join([aligner.written[i] for i in own])[:-1]).hexdigest() if own else "")
    sizes, pairs, times = aligner.aligned
    place, counts = np.fromiter(chain.from_iterable(places), np.int64), np.array([len(p) for p in places], np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    numbers = np.stack([np.bincount(owner, weights=c, minlength=len(counts)) for c in sizes[place, :3].T]).astype(np.int64)
    linked = _ranges((np.cumsum(sizes[:, 3]) - sizes[:, 3])[place], sizes[place, 3])
    distinct, place_ = _numbered(pairs[linked])
    # Each pair once for each document, with the number of links.
    every = np.repeat(owner, sizes[place, 3]) * max(len(distinct), 1) + place_
    own, links = np.unique(every, return_counts=True)
    often = np.flatnonzero(times[linked] > 1)
    np.add.at(links, np.searchsorted(own, every[often]), times[linked[often]] - 1)
    owner, place = np.divmod(own, max(len(distinct), 1))
    n_links = np.bincount(owner, weights=links, minlength=len(counts)).astype(np.int64)
    n_pairs, documents = np.bincount(owner, minlength=len(counts)), np.bincount(place, minlength=len(distinct))
    return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), **_row(
        doc_id=ids.cast(pa.int64()), n_a=pa.array(numbers[0]), n_b=pa.array(numbers[1]), n_groups=pa.array(numbers[2]),
        n_links=pa.array(n_links), n_pairs=pa.array(n_pairs), groups_sha256=pa.array(written, pa.string()),
        pair=pa.array(place.astype(np.int32)), links=pa.array(links),
        held=pa.StructArray.from_arrays([pa.array(distinct), pa.array(documents)], ["ids", "documents"]))})


def _count_links(rows: pa.Table, usual: pa.Table) -> pa.Table:
    """The documents of a block, with how usual their links are; ``usual`` has every pair of the block."""
    row = {c: rows[c].combine_chunks().flatten() for c in rows.column_names if c != "block"}
    usual = usual.sort_by("ids")
    place, links = row["pair"].to_numpy(), row["links"].to_numpy()
    ends = np.cumsum(row["n_pairs"].to_numpy())

    def per_document(values: np.ndarray) -> pa.Array:
        upto = np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])]
        return pa.array(np.diff(upto).astype(np.int64))

    if len(place):
        count, best = usual["documents"].to_numpy()[place], usual["best"].to_numpy()[place]
    else:
        count = best = np.zeros(0, np.int64)
    return pa.table({**{c: row[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                     "n_best": per_document(links * best), "count_sum": per_document(links * count),
                     "groups_sha256": row["groups_sha256"]})


def align_tokenizers(docs: DataFrame, byte_level_file: str, pieces_file: str, *, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """Per document: (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    Tokenizer A is a byte-level vocabulary that reads the text after a space; B is a SentencePiece
    vocabulary that puts the space there itself. Where tokens of both end at the same byte, a group
    ends. Every token of A in a group is linked with every one of B there. A pair of ids is as usual
    as the number of documents that link it: ``count_sum`` adds that up over a document's links, and
    ``n_best`` counts the links that no other partner of A's id beats. ``groups_sha256`` is the
    checksum of all groups in writing.

    Texts that are NULL or empty, or that the tokens of one side don't spell, have no tokens: zeros and
    an empty checksum. Repeated rows count as documents of their own. Ids must be whole numbers. Every
    executor reads both files.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(byte_level_file, pieces_file), TaskContext.get().partitionId() << PAIR
        for batch in batches:
            for p in parts(batch["text"], PART_BYTES):
                yield _align_part(batch["doc_id"][p], batch["text"][p], aligner, block)
                block += 1

    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = shared_table(slim.mapInArrow(align, BLOCK), "token-groups")
    held = blocks.select("block", F.inline("held"))
    totals = shared_table(held.groupBy("ids").agg(F.sum("documents").alias("documents")), "token-pairs")
    first = F.shiftright("ids", PAIR)
    highest = totals.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    usual = (totals.join(highest, first == F.col("first"))
             .select("ids", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best")))
    answers = held.select(F.col("block").alias("asking"), "ids").join(usual, "ids")
    return blocks.drop("held").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(_count_links, RESULT)
