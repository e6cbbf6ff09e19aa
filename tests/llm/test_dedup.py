"""Near duplicates and repeated passages against brute force, on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import near_dup, substring_dup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, component_id string"


def made_up_documents():
    """Random texts with exact copies, edited copies, a shared passage and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    for i in range(60):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
        texts.append(rng.choice(["  ", "\n"]).join(words))
    texts += [f"{rng.choice(vocabulary)} {passage} {rng.choice(vocabulary)}" for _ in range(10)]
    texts += ["", "   ", None, "one", "ONE", "one two", "x " * 3000]
    return [(i, t, "input column") for i, t in enumerate(rng.sample(texts, len(texts)))]


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets, label = {i: shingles(t) for i, t, _ in rows}, {i: i for i, *_ in rows}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up_documents()
    found = near_dup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == components(rows)


def test_signatures_of_unrelated_long_texts_differ():
    texts = [" ".join(f"{p}{i}" for i in range(1000)) for p in "ab"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": texts})
    found = next(near_dup._features(iter([batch])))["signature"].to_pylist()
    a, b = (np.frombuffer(s, np.uint8) for s in found)
    assert np.count_nonzero(a == b) < 10


def test_large_groups_are_cut_into_packs_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "PACK_WEIGHT", 3000)
    rows = made_up_documents()
    found = near_dup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == components(rows)


def test_documents_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f", ""), (3, "a b c d e f", ""), (3, "a b c d e f", ""), (7, "A b c d e f", "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {tuple(r) for r in near_dup.near_duplicates(docs).collect()}
    assert found == {(None, 2, None, True), (3, 2, 3, True), (7, 2, 3, False)}
    kept = near_dup.drop_near_duplicates(docs)
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["3", "3", "None"]
    assert kept.columns == docs.columns


def without_earlier_windows(rows):
    first = {}
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, i), i)
    kept = {}
    for i, text, _ in rows:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < i:
                gone |= set(range(k, k + 13))
        kept[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return kept


@pytest.mark.parametrize("block_bytes", [4 << 20, 3000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, block_bytes):
    from fleetlake.llm import blocks
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(blocks, "SLICE_BYTES", 5 * block_bytes)
    rows = made_up_documents()
    found = substring_dup.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == without_earlier_windows(rows)
    assert all(sum(f["words"] for f in r["factors"]) == r["n_removed"] for r in found)


def test_documents_without_id_are_spread_over_blocks(spark, monkeypatch):
    from fleetlake.llm import blocks
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    rows = [(i if i % 3 else None, f"text {i} " * 10, "") for i in range(600)]
    dealt, _ = blocks.document_blocks(spark.createDataFrame(rows, DOCS))
    sizes = [r["count"] for r in dealt.where("doc_id is null").groupBy("_block").count().collect()]
    assert sum(sizes) == 200 and max(sizes) < 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_dup.near_duplicates(docs).count() == 0
    assert substring_dup.remove_repeated_passages(docs).count() == 0
