"""Quality rules, shards and mixes on small made-up tables with odd rows."""

import re
import zlib
from collections import Counter

from fleetlake.llm import mixing, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, size string, kept string, shard string"


def table(spark, texts, sources=("a", "b", None)):
    """Texts as documents of repeating sources, with columns named like those that are added."""
    rows = [(i, t, "en" if i % 5 else None, sources[i % len(sources)], "s", "k", "h") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n ", "one", "é ß x\x0by", "a b c d e f g h " * 4, "x\nx\nx\n\n\n", "#$%& <|> " * 9,
       "\n".join(["same line here"] * 7), "long " * 4000, "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 0"]


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measures_equal_plain_counts(spark):
    found = quality.judge_quality(table(spark, ODD)).collect()
    assert len(found) == len(ODD)
    for r in found:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == measures(ODD[r["doc_id"]])
        assert r["base_failed"] == (got[0] < 20 or 100 * got[4] > 30 * got[0])
        assert not (r["base_failed"] and r["kept"])


def test_limits_follow_each_source_and_keep_ordinary_documents(spark):
    # Source a is plain prose, source b has tables; an outlier of a would be ordinary in b.
    plain = [" ".join(f"w{i}x{k}" for k in range(30 + i % 9)) for i in range(300)]
    tables = [" | ".join(f"c{i}x{k}" for k in range(30 + i % 9)) for i in range(300)]
    rows = [(i, t, "en", "a") for i, t in enumerate(plain)] + [(1000 + i, t, "en", "b") for i, t in enumerate(tables)]
    docs = spark.createDataFrame([*rows, (5000, tables[0], "en", "a")], "doc_id bigint, text string, lang string, source string")
    dropped = {r["doc_id"] for r in quality.judge_quality(docs).where("not kept").collect()}
    assert dropped == {5000}


def test_shards_are_even_gapless_and_keep_small_groups_whole(spark):
    texts = [f"text {i} " + "x" * (i * 37 % 200) for i in range(900)] + [f"copy {i % 40}" for i in range(80)] \
        + ["the same text again"] * 700 + [None, ""]
    rows = sharding.shard_documents(table(spark, texts), 8).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["size"] == len((text or "").encode()) + 16
        assert r["text_crc32"] == (None if text is None else zlib.crc32(text.encode()))
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.2 * min(sizes.values())
    for shard in sizes:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    copies = {}
    for r in rows:
        if (texts[r["doc_id"]] or "").startswith("copy"):
            copies.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert all(len(s) == 1 for s in copies.values())


def test_written_shards_hold_every_document(spark, tmp_path):
    sharding.write_shards(sharding.shard_documents(table(spark, ODD * 3), 3), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3 * len(ODD)


def expected_targets(sizes, weights, share):
    """Deal by weight, stop at twice the size, deal the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        dealt = {s: target[s] + left * weight[s] / total for s in open_}
        left = sum(max(0, d - 2 * sizes[s]) for s, d in dealt.items())
        target |= {s: min(d, 2 * sizes[s]) for s, d in dealt.items()}
        open_ = {s for s in open_ if target[s] < 2 * sizes[s]}
    return target


def test_mix_meets_its_targets_and_repeats_exactly(spark):
    texts = ["w " * (1 + i * 7 % 90) for i in range(1200)] + [None, "", " "]
    docs = table(spark, texts, ("a", "b", None, "c", "d", "a", "a"))
    rows = mixing.mix_documents(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    want = expected_targets(sizes, mixing.WEIGHTS, mixing.TOTAL_SHARE)
    for source in sizes:
        assert abs(targets[source] - want[source]) < 1e-6 * max(1, want[source])
        assert abs(taken[source] - want[source]) <= 90
    again = {r["doc_id"]: r["copies"] for r in mixing.mix_documents(docs.repartition(3)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in rows}
    mixed = mixing.repeat_copies(mixing.mix_documents(docs))
    assert mixed.count() == sum(again.values())


def test_preferred_documents_are_taken_more_often(spark):
    texts = ["w " * (10 if i % 2 else 600) for i in range(2000)]
    rows = mixing.mix_documents(table(spark, texts, ("a",)), total_share=0.5).collect()
    short, long = ([r["copies"] for r in rows if r["size"] == n] for n in (10, 600))
    assert sum(long) / len(long) > sum(short) / len(short)


def test_empty_tables(spark):
    docs = table(spark, [])
    assert quality.judge_quality(docs).count() == 0
    assert sharding.shard_documents(docs, 4).count() == 0
    assert mixing.mix_documents(docs).count() == 0
