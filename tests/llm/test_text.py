"""Personal data, URL rules, vocabulary pieces, language model and vector search."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import blocks, log_bilinear, pieces, pii, top_k, url_filter
from fleetlake.llm.words import batch_words

# All addresses, numbers and accounts below are made up for the tests.
PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) \
                    or kind == "card" and not (14 <= len(digits) <= 19 and pii.luhn(digits)) \
                    or kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_certain_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a@b.co", "x%y@", "@", ".", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999",
             "+", "0", "12", " ", "-", "é", "\n", "user@mail.example.com", "1.2.3.4.5.6.7.8", "(", "00010.1.1.1"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        got = [s[:3] for s in pii.find_spans(text) if s[0] in pii.CERTAIN_KINDS]
        assert got == plain_spans(text), text


def test_context_and_checksums_decide_doubtful_spans():
    kinds = lambda text: [s[0] for s in pii.find_spans(text)]
    assert kinds("pay to DE89 3704 0044 0532 0130 00 now") == ["iban"]
    assert kinds("pay to DE88 3704 0044 0532 0130 00 now") == []
    assert kinds("her SSN is 123-45-6789") == ["national_id"] and kinds("part 123-45-6789") == []
    assert kinds("phone (555) 010-9999") == ["local_phone"] and kinds("item 555 010 9999") == []


def test_masked_texts_and_odd_rows(spark):
    rows = [(1, "to a@b.co or +1 555 010 9999."), (2, None), (3, ""), (4, "é" * 5 + " 1.2.3.4"), (5, "9" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("found", pii.personal_spans(F.col("text")))
    got = {r["doc_id"]: r["masked"] for r in docs.select("doc_id", pii.masked(F.col("text"), F.col("found")).alias("masked")).collect()}
    assert got == {1: "to <EMAIL> or <PHONE>.", 2: None, 3: "", 4: "ééééé <IP>", 5: "9" * 200_000}


def test_url_rules(spark):
    urls = {
        "https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://x.net/fr/": ("x.net", "/fr/", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://example.com/de/9": ("example.com", "/de/9", "example.com/de/", "block"),
        "http://badexample.com/de/9": ("badexample.com", "/de/9", None, "allow"),
        "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://cheap-pills.example.com/en": ("cheap-pills.example.com", "/en", None, "block"),
        "http://spills.example.com/pills": ("spills.example.com", "/pills", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "input") for u in urls], "url string, rule string")
    judged = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert judged == urls
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


TEXTS = ["", None, " ", "a  b\n\n c", "日本😀語\tÄ", "\n", "  indented", "x" * 3000, "The quick brown fox.", "\x00é",
         "▁", "a ▁b▁ \n▁"]


def test_pieces_spell_every_text_again(vocabulary):
    coder = pieces.PieceCoder(vocabulary)
    assert coder.decode(coder.encode(pa.array(TEXTS))).to_pylist() == TEXTS


def test_checked_pieces_of_a_column(spark, vocabulary):
    texts = spark.createDataFrame([(i, t, "input") for i, t in enumerate(TEXTS)], "i int, text string, piece_ids string")
    coded = pieces.add_checked_pieces(texts, vocabulary).withColumn("ids", pieces.encode_pieces(F.col("text"), vocabulary))
    rows = {r["i"]: r for r in coded.collect()}
    assert len(rows) == len(TEXTS) and all(r["spells_text"] and r["piece_ids"] == r["ids"] for r in rows.values())
    assert rows[0]["piece_ids"] == [] and rows[1]["piece_ids"] is None
    assert coded.where("i < 0").count() == 0


def test_pieces_are_the_best_split(vocabulary):
    scores = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True) if s is not None}
    for text in ("internationalization", "of the unusualness", "qzxv  kk"):
        marked = pieces.SPACE + text.replace(" ", pieces.SPACE)
        best = [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max(best[i] + scores.get(marked[i:end], pieces.UNKNOWN_SCORE if end - i == 1 else -1e9) for i in range(end)))
        ids = pieces.PieceCoder(vocabulary).encode(pa.array([text])).to_pylist()[0]
        assert abs(sum(vocabulary.scores[i] for i in ids) - best[-1]) < 1e-9


def test_model_counts_scores_and_normalisation(spark):
    # Two made-up languages: the words before tell which words follow.
    rng = random.Random(1)
    languages = [[f"{p}{i}" for i in range(40)] for p in "ab"]
    texts = [" ".join(rng.choices(languages[i % 2], k=60)) for i in range(1500)] + ["", None, "unseen A1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = log_bilinear.score_documents(docs).collect()
    out = log_bilinear.held_out(list(range(len(texts))))
    counts, total = {}, 0
    for text, held in zip(texts, out, strict=True):
        for w in [] if held else [*(text or "").lower().split(), None]:
            counts[w], total = counts.get(w, 0) + 1, total + 1
    for r in rows:
        tokens = [*(texts[r["doc_id"]] or "").lower().split(), None]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            out[r["doc_id"]], len(tokens), sum(w in counts for w in tokens), total)
        assert abs(r["base_score"] - base) < 1e-6 * abs(base)
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen) + 0.05 * sum(r["n_tokens"] for r in unseen)


def test_probabilities_of_all_entries_sum_to_one():
    rng = np.random.default_rng(2)
    words = batch_words(pa.array(["a b c d e"])).hashes
    model = log_bilinear.new_model(words, np.array([9, 7, 5, 3, 1]), np.array([2, 0, 2, 1, 2]), np.array([4, 0, 6, 2]))
    model = model._replace(target=rng.normal(size=model.target.shape).astype(np.float32))
    entries = np.arange(model.starts[-1])
    assert len(entries) == 9 and len(set(model.entries(words, np.array([2, 0, 2, 1, 2])))) == 5
    for before in range(len(model.context)):
        for last in range(len(model.context)):
            logs = model.log_probabilities(np.full(9, before), np.full(9, last), entries)
            assert abs(np.exp(logs).sum() - 1) < 1e-4
            assert np.exp(logs[model.entries(np.zeros(1, np.uint64), np.array([1]))]) == 0  # the group has no other words


def test_model_learns_from_rare_words(spark):
    # Two made-up languages: 20 words make up a third of each, 6,000 rare ones the rest.
    rng = random.Random(3)
    languages, weights = [[f"{p}{i}" for i in range(6020)] for p in "ab"], [150] * 20 + [1] * 6000
    texts = [" ".join(rng.choices(languages[i % 2], weights, k=100)) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    held = [r for r in log_bilinear.score_documents(docs).collect() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert gain > 0.15  # knowing the language is worth 0.3


def test_word_groups_come_from_every_text(spark, monkeypatch):
    # Two made-up languages in a few texts, far fewer than the slices of the vocabulary.
    rng = random.Random(4)
    languages, found = [[f"{p}{i}" for i in range(30)] for p in "ab"], []
    texts = [" ".join(rng.choices(languages[i % 2], k=400)) for i in range(12)]
    new_model = log_bilinear.new_model
    monkeypatch.setattr(blocks, "SLICE_BYTES", 200)
    monkeypatch.setattr(log_bilinear, "new_model", lambda *known: found.append(known) or new_model(*known))
    log_bilinear.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    ((words, _, groups, _),) = found
    group_of = dict(zip(words.tolist(), groups.tolist(), strict=True))
    a, b = ({group_of[h] for h in batch_words(pa.array([" ".join(names)])).hashes.tolist()} for names in languages)
    assert a and b and not a & b


def test_model_on_odd_tables(spark):
    kind = "doc_id bigint, text string"
    assert log_bilinear.score_documents(spark.createDataFrame([], kind)).count() == 0
    rows = log_bilinear.score_documents(spark.createDataFrame([(None, "a b"), (None, None)], kind)).collect()
    assert [r["held_out"] for r in rows] == [True, True] and {r["train_tokens"] for r in rows} == {0}
    assert all(np.isfinite(r["score"]) for r in rows)


@pytest.mark.parametrize("shard_rows", [8192, 100])
def test_search_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 16)
    rng = np.random.default_rng(4)
    points = {i: rng.normal(size=6).round(1).tolist() for i in range(500)}
    points |= {i: points[3] for i in range(500, 650)}  # one vector many times
    odd = [(900, None), (1000, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1100, [float("nan")] * 6), (1200, []), (None, [1.0] * 6)]
    docs = spark.createDataFrame([*points.items(), *odd, (7, points[7])], "vec_id bigint, embedding array<float>")
    vectors = docs.select("vec_id", top_k.whole_vector(F.col("embedding")).alias("vector"))
    found = {}
    for r in top_k.top_inner_products(vectors, F.col("vec_id") % 100 == 0, 10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = {i: np.floor(np.float32(v).astype(float) * 1024).astype(int) for i, v in points.items()}
    assert set(found) == set(range(0, 650, 100))
    for q, got in found.items():
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        assert [got[k] for k in range(1, 11)] == [(i, -s) for s, i in best]


def test_search_with_few_or_no_points(spark):
    kind = "vec_id bigint, vector array<bigint>"
    assert top_k.top_inner_products(spark.createDataFrame([], kind), F.col("vec_id") % 100 == 0, 10).count() == 0
    few = spark.createDataFrame([(100, [1, 2]), (5, [3, 4]), (6, [1, 1, 1])], kind)
    assert [tuple(r) for r in top_k.top_inner_products(few, F.col("vec_id") % 100 == 0, 10).collect()] == [(100, 1, 5, 11)]
