"""Text to vocabulary pieces and back, by batched Viterbi search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from fleetlake.llm.words import BYTE_HASHES, mix, parts, powers, stretch_hashes, text_bytes

SPACE = "▁"
#: The code of a mark that a text itself holds, past all code points; it is spelled in bytes.
PLAIN_MARK = 0x110001
UNKNOWN_SCORE = -100.0
CELLS = 1 << 18
LEADING_BITS = 20
#: Text encoded at a time; repeated words are searched once.
PART_BYTES = 2 << 20
DECODED_ROWS = 1000


class Vocabulary(NamedTuple):
    """``pieces`` by id, with the log-probability of each; None for ids that no text yields."""

    pieces: list[str]
    scores: list[float | None]
    byte_ids: list[int]


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback, on the machine that plans the job.

    A unigram model brings log-probabilities. A merge model has ranks instead: there a piece's
    probability falls with its rank as word frequencies do, so that of two splits with as many
    pieces the one with more frequent pieces wins, and fewer pieces beat more.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    pieces = [model.id_to_piece(i) for i in ids]
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
    raw = [model.get_score(i) for i in ids]
    ranked = min(s for s, p in zip(raw, plain, strict=True) if p) < -1000
    scores = [(-FEWER - math.log(1 + i) if ranked else s) if p else None
              for i, s, p in zip(ids, raw, plain, strict=True)]
    return Vocabulary(pieces, scores, [i for i in ids if model.is_byte(i)])


FEWER = 4.0


class PieceCoder:
    """Encodes batches of texts; holds the piece hashes in sorted order."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = [i for i, s in enumerate(vocabulary.scores) if s is not None]
        texts = [vocabulary.pieces[i] for i in ids]
        if any("\n" in t or SPACE in t.lstrip(SPACE) for t in texts):
            raise ValueError("pieces must not hold line ends or spaces after other characters")
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        hashes = stretch_hashes(_codes("".join(texts)), ends - lengths, ends)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(ids, np.int32)[order]
        self.scores = np.array([vocabulary.scores[i] for i in ids])[order]
        self.longest, self.byte_ids = int(lengths.max()), vocabulary.byte_ids
        # Where the keys of each leading-bits value start; one holds a few keys at most.
        starts = np.searchsorted(self.keys, np.arange(1 << LEADING_BITS, dtype=np.uint64) << np.uint64(64 - LEADING_BITS))
        self.starts = np.minimum(starts, len(ids) - 1).astype(np.int32)
        self.most_per_start = int(np.diff(starts, append=len(ids)).max())
        raw = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.byte_ids):
            raw[i] = bytes([value])
        self.raw = pa.array(raw, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; NULL for NULL and an empty list for an empty text."""
        data, bounds = text_bytes(pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")))
        data = data[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        # A stretch that no piece crosses starts with its spaces; a line end stands alone.
        line, space = data == ord("\n"), data == ord(" ")
        first = line | space
        first[1:] &= line[1:] | ~space[:-1]
        first[1:] |= line[:-1]
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        every = pa.array(stretch_hashes(BYTE_HASHES[data], starts, ends)).dictionary_encode()
        places = np.empty(len(every.dictionary), np.int64)
        places[every.indices.to_numpy()] = np.arange(len(starts))
        raw = data.tobytes()
        distinct = [raw[a:b].decode() for a, b in zip(starts[places].tolist(), ends[places].tolist(), strict=True)]
        lists = self._encode_chunks(distinct).take(every.indices)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), lists.flatten(), mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts that lists of ids stand for."""
        if isinstance(ids, pa.ChunkedArray):
            ids = ids.combine_chunks()
        offsets = pa.array(np.concatenate([[0], np.cumsum(
            pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]).astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, self.raw.take(ids.flatten()), mask=ids.is_null())
        joined = pc.binary_join(lists, b"")
        try:
            return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)
        except pa.ArrowInvalid:  # lists that no text has may spell broken characters
            return pa.array([None if t is None else t[1:].decode("utf-8", "replace") for t in joined.to_pylist()],
                            pa.string())

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Best pieces of each distinct stretch; stretches of one length are searched together."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        order = np.argsort(lengths, kind="stable")
        found, at = [], 0
        while at < len(order):
            n = int(lengths[order[at]])
            upto = min(int(np.searchsorted(lengths[order], n, "right")), at + max(1, CELLS // n))
            rows = order[at:upto]
            found.append(self._search(_text_codes("".join(chunks[i] for i in rows)).reshape(-1, n)))
            at = upto
        if not found:
            return pa.array([], pa.list_(pa.int32()))
        counts = np.concatenate([c for c, _ in found])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                         pa.array(np.concatenate([i for _, i in found])))
        return lists.take(pa.array(np.argsort(order)))

    def _search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of pieces and all ids of equally long stretches, one a row."""
        rows, n = codes.shape
        up, down = powers(n + 1)
        sums = np.zeros((rows, n + 1), np.uint64)
        np.cumsum(codes * up[:n], axis=1, out=sums[:, 1:])
        best, back, piece = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), np.int64), np.zeros((rows, n + 1), np.int64)
        every = np.arange(rows)
        for end in range(1, n + 1):
            first = max(0, end - self.longest)
            hashes = mix((sums[:, end, None] - sums[:, first:end]) * down[first:end])
            place, known = self._probe(hashes)
            score = np.where(known, self.scores[place], -np.inf)
            score[:, -1] = np.where(known[:, -1], score[:, -1], UNKNOWN_SCORE)
            score += best[:, first:end]
            pick = np.argmax(score, axis=1)
            best[:, end], back[:, end] = score[every, pick], first + pick
            piece[:, end] = np.where(known[every, pick], self.ids[place[every, pick]], -1)
        used, at = np.zeros((rows, n + 1), bool), np.full(rows, n)
        while at.any():
            used[every, at] = True
            at = back[every, at]
        used[:, 0] = False
        row, end = np.nonzero(used)
        ids = piece[row, end]
        if (ids >= 0).all():
            return used.sum(axis=1), ids.astype(np.int32)
        spelled = iter(_characters(codes[row[ids < 0], end[ids < 0] - 1]))
        lists = [[i] if i >= 0 else [self.byte_ids[b] for b in next(spelled).encode()] for i in ids.tolist()]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return (np.bincount(row, weights=sizes, minlength=rows).astype(np.int64),
                np.array([i for found in lists for i in found], np.int32))

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash among the sorted keys, and whether it is there."""
        place = self.starts[hashes >> np.uint64(64 - LEADING_BITS)]
        known = self.keys[place] == hashes
        for step in range(1, self.most_per_start):
            later = np.minimum(place + step, len(self.keys) - 1)
            hit = self.keys[later] == hashes
            place, known = np.where(hit, later, place), known | hit
        return place, known


def _codes(text: str) -> np.ndarray:
    """Code points plus one, so that none is zero."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


def _text_codes(text: str) -> np.ndarray:
    """Codes of a text as pieces spell it: a space is the mark, and a mark is in no piece."""
    codes = _codes(text)
    space, mark = codes == ord(" ") + 1, codes == ord(SPACE) + 1
    codes[space], codes[mark] = ord(SPACE) + 1, PLAIN_MARK
    return codes


def _characters(codes: np.ndarray) -> list[str]:
    """The characters of a text that these codes stand for."""
    spelled = {PLAIN_MARK: SPACE, ord(SPACE) + 1: " "}
    return [spelled.get(c) or chr(c - 1) for c in codes.tolist()]


def encode_pieces(text: Column, vocabulary: Vocabulary) -> Column:
    """Ids of the best pieces of each text; NULL stays NULL and an empty text has none."""
    coder = PieceCoder(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [coder.encode(texts[p]) for p in parts(texts, PART_BYTES)]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def add_checked_pieces(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` of each text and whether they spell it again (``spells_text``; true for NULL).

    Rows leave a task in small parts, so that it holds few lists of ids at a time. Columns of the input
    named like the added ones are replaced.
    """
    coder, kept = PieceCoder(vocabulary), docs.drop("piece_ids", "spells_text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in parts(batch[text], PART_BYTES):
                part = batch.slice(p.start, p.stop - p.start)
                ids = coder.encode(part[text])
                same = pc.or_kleene(part[text].is_null(), pc.equal(coder.decode(ids), part[text]))
                yield pa.RecordBatch.from_arrays([*part.columns, ids, same], [*part.schema.names, "piece_ids", "spells_text"])

    schema = StructType([*kept.schema.fields, StructField("piece_ids", ArrayType(IntegerType())), StructField("spells_text", BooleanType())])
    return kept.mapInArrow(encode, schema)


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of each list of ids."""
    coder = PieceCoder(vocabulary)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        found = [coder.decode(lists[at:at + DECODED_ROWS]) for at in range(0, len(lists), DECODED_ROWS)]
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    return decode(ids)
