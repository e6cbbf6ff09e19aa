"""Exact token counts of texts of any length.

Where the tokenizer drops spaces, each distinct word is encoded once. Long stretches are encoded in overlapping chunks.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.words import parts

#: Characters encoded at a time, and those that a chunk at first shares with the one before.
CHUNK, OVERLAP = 1 << 16, 1 << 10
PART_BYTES = 1 << 20
#: Words that a task remembers, and their characters.
REMEMBERED, REMEMBERED_CHARACTERS = 400_000, 1 << 24
WHITE = " \t\n\r"


class TokenCounter:
    """Counts the tokens that the file's tokenizer gives, without any that it adds itself.

    Long texts need a tokenizer that never joins characters across white space.
    """

    def __init__(self, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        # The white space before a special token is cut otherwise if the chunk ends inside that token.
        self.longest = max((len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), default=0)
        self.by_word = self._drops_spaces()
        self.known: dict[str, int] = {}
        self.characters = 0

    def _drops_spaces(self) -> bool:
        """Whether spaces only part words, so that a text has the tokens of its words."""
        sample, normalizer, cutter = " a b ", self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return (cutter is not None and (normalizer is None or normalizer.normalize_str(sample) == sample)
                and [span for _, span in cutter.pre_tokenize_str(sample)] == [(1, 2), (3, 4)]
                and not any(" " in t.content for t in self.tokenizer.get_added_tokens_decoder().values()))

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._count_whole(texts)
        if len(self.known) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.known, self.characters = {}, 0
        words = [t.split(" ") for t in texts]
        new = [w for w in set(chain.from_iterable(words)) if w not in self.known]
        self.known.update(zip(new, self._count_whole(new), strict=True))
        self.characters += sum(map(len, new))
        return [sum(map(self.known.__getitem__, w)) for w in words]

    def _count_whole(self, texts: list[str]) -> list[int]:
        whole = [t if len(t) <= self.chunk else "" for t in texts]
        counts = [len(e) for e in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
        return [n if len(t) <= self.chunk else self._count_long(t) for t, n in zip(texts, counts, strict=True)]

    def _starts(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of a chunk start in the text, and those starts that no token before reaches over."""
        spans = self.tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T + begin
        return starts, starts[np.append(begin, ends[:-1])[:len(starts)] <= starts]

    def _count_long(self, text: str) -> int:
        """Each chunk counts from a boundary it shares with the one before, up to the next.

        Without such a boundary the overlap grows, at last to the whole chunk before.
        """
        total, begin, end = 0, 0, self.chunk
        left, edges = self._starts(text, begin, end)
        while end < len(text):
            overlap, upto = self.overlap, end + max(self.chunk, end - begin)
            while True:
                at = max(begin, end - overlap)
                right, further = self._starts(text, at, upto)
                cut = begin if at == begin else stable_boundary(text, edges[edges <= end - self.longest], further)
                if cut is not None:
                    break
                overlap *= 8
            total += int(np.count_nonzero((left >= begin) & (left < cut)))
            left, edges, begin, end = right, further, cut, upto
        return total + int(np.count_nonzero(left >= begin))


def stable_boundary(text: str, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last place after white space where two encodings both start a token.

    No token reaches over white space, so what stands before such a place has no effect on the
    tokens after it, and the other way round.
    """
    for place in np.intersect1d(left, right)[::-1].tolist():
        if place and text[place - 1] in WHITE and not text[place].isspace():
            return place
    return None


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each text; none for NULL and empty texts. Every executor reads the tokenizer's file."""
    loaded: list[TokenCounter] = []

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(TokenCounter(tokenizer_file))
        found = [n for p in parts(texts, PART_BYTES) for n in loaded[0].count(pc.fill_null(texts[p], "").to_pylist())]
        return pa.array(found, pa.int64())

    return count(text)
