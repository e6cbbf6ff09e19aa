"""Token counts, tokenizer alignment and resampling against plain versions on small made-up texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import resampling, token_alignment, token_counts


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


PARTS = ["word", "It's", " ", "  ", "\n", "\t ", "é", "é", "日本語", "😀", "<|endoftext|>", "<s>", ".", "...", "ꙮ", " ", " ",
         "42", "X", "ß", "\x00", "don't", "ÀÉ", "́", "\x1c", "​", "\x85"]


def random_texts(seed, n, longest):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_count_the_tokens_of_the_whole_text(name):
    small = token_counts.TokenCounter(tokenizer(name), chunk=60, overlap=24)
    texts = [*random_texts(1, 1500, 120), "x" * 500, "日本" * 300, "a b " * 200, "<|endoftext|>" * 30, " " * 300, ""]
    whole = [len(e) for e in small.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert small.count(texts) == whole


def test_repeated_words_are_encoded_once():
    counter, encoded = token_counts.TokenCounter(tokenizer("word_bpe_49k.json")), []
    whole = counter._count_whole
    counter._count_whole = lambda texts: encoded.extend(texts) or whole(texts)
    assert counter.count(["one two one", "Two two  three"]) == counter.count(["one two one", "Two two  three"]) == [3, 3]
    assert sorted(encoded) == ["", "Two", "one", "three", "two"]


def test_token_counts_of_a_column(spark):
    texts = ["", None, "a b", "A <|endoftext|> b", "long text " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", token_counts.token_count(F.col("text"), tokenizer("word_bpe_49k.json")).alias("n")).collect()
    assert {r["i"]: r["n"] for r in rows} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 40_000}


def plain_alignment(text, a, b, a_bytes):
    """Groups of both tokenizers' ids, from the bytes of the whole text's tokens."""
    first = a.encode(" " + text, add_special_tokens=False).ids if text else []
    second = b.encode(text) if text else []
    b_bytes = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in second]
    a_bytes = [a_bytes(i) for i in first]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return []
    groups, i, j, at_a, at_b, group = [], 0, 0, 0, 0, ([], [])
    while i < len(first) or j < len(second):
        if at_a <= at_b:
            group[0].append(first[i])
            at_a, i = at_a + len(a_bytes[i]), i + 1
        else:
            group[1].append(second[j])
            at_b, j = at_b + len(b_bytes[j]), j + 1
        if at_a == at_b and group[1]:
            groups.append(group)
            group = ([], [])
    return groups


def test_alignment_equals_the_plain_one(spark):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    aligner = token_alignment.Aligner(*files)
    texts = [None, "", " ", "  ", "a", "x" * 3000, "▁ mark", "日本語の文章です。", "ab " * 50, "ab " * 50, *random_texts(2, 400, 30),
             "<|endoftext|> is text here", "\n\n  a  \n b "]
    groups = [plain_alignment(t or "", aligner.a, aligner.b, aligner.a_bytes.__getitem__) for t in texts]
    links = [Counter((x, y) for g in found for x in g[0] for y in g[1]) for found in groups]
    documents = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(best.get(x, 0), n)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, block string")
    rows = token_alignment.align_tokenizers(docs.repartition(3), *files).collect()
    assert len(rows) == len(texts) and sum(map(bool, groups)) > 300
    for r in rows:
        found, linked = groups[r["doc_id"]], links[r["doc_id"]]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found)
        assert tuple(r)[1:] == (
            sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), linked.total(),
            sum(n for p, n in linked.items() if documents[p] == best[p[0]]), sum(n * documents[p] for p, n in linked.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else ""), texts[r["doc_id"]]
    assert token_alignment.align_tokenizers(docs.where("doc_id < 0"), *files).count() == 0


def test_remembered_stretches_stay_small(monkeypatch):
    aligner = token_alignment.Aligner(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    monkeypatch.setattr(token_alignment, "REMEMBERED_CHARACTERS", 5000)
    for i in range(20):  # few stretches, but long ones
        aligner.align({f" {i}" + "ab" * 1000})
    assert len(aligner.known) <= 3 and len(aligner.written) == len(aligner.aligned.sizes) == len(aligner.known)


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest, buckets):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


@pytest.mark.parametrize("longest,chunk", [(1, 1 << 20), (3, 1 << 20), (3, 7), (1, 1)])
def test_features_are_runs_of_words(monkeypatch, longest, chunk):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", chunk)
    for text in [None, "", "One two, ÄÖ two-3_x", "a\x00b" * 40, "x" * 500, "the cat the cat the dog " * 9, "É é́ 日本 1"]:
        words, runs = plain_features(text, longest, 50)
        assert resampling.Features(longest, 50).count(text) == (words, Counter(runs))


def test_draw_equals_the_plain_one(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh" if i % 3 else "mnopqrst", k=15 + i % 12)) for i in range(400)] + [None, "", "a " * 25]
    target = ["m n o p", "q r s t t", None, "A a"]
    source = Counter(b for t in texts for b in plain_features(t, 1, 10_000)[1])
    wanted = Counter(b for t in target for b in plain_features(t, 1, 10_000)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000))))
    expected = {}
    for i, t in enumerate(texts):
        words, runs = plain_features(t, 1, 10_000)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs))
        expected[i] = [words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, e in expected.items() if e[0] >= 20), key=lambda i: (-expected[i][3], i))
    for n, i in enumerate(able[:10 * len(able) // 100], 1):
        expected[i][4] = n
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, rank int").repartition(7)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resampling.resample(docs, items).collect()
    assert {r["doc_id"]: list(r)[1:] for r in rows} == {i: e[1:] for i, e in expected.items()}
    like = [r["doc_id"] % 3 == 0 for r in rows if r["rank"]]
    assert len(like) > 10 and sum(like) > 0.9 * len(like)
    assert resampling.resample(docs.limit(0), items.limit(0)).count() == 0
