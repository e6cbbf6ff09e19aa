"""Quality rules whose limits follow each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import words
from fleetlake.session import shared_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SKETCH_SIZE = 200
#: A source with fewer documents in a language follows the limits of the whole language.
MIN_GROUP = 200
FENCE = 3.0
#: The least distance from the quartiles at which a document can be an outlier.
SLACK = {"symbols_per_word": 0.1, "repeated_line_share": 0.3, "mean_word_length": 2.0}


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *SLACK)


def _shifted_pairs(hashes: Column, by: int) -> Column:
    """Hashes of elements ``by`` places apart, in order."""
    n = F.greatest(F.size(hashes) - by, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(by + 1), n),
                      lambda a, b: F.xxhash64(a, b))


def _covered_by_repeats(windows: Column) -> Column:
    """Words that lie in a window found twice or more: window hashes are sorted with their
    places, those equal to a neighbour are repeats, and overlaps count once."""
    def with_sorted(ranked: Column) -> Column:
        n = F.size(ranked)
        none = F.lit(None).cast(PLACED)
        before = F.concat(F.array(none), F.slice(ranked, F.lit(1), n - 1))
        after = F.concat(F.slice(ranked, F.lit(2), n - 1), F.array(none))
        marks = F.zip_with(before, after, lambda a, b: F.struct(a["h"].alias("a"), b["h"].alias("b")))
        places = F.zip_with(ranked, marks, lambda x, m: F.when(
            x["h"].eqNullSafe(m["a"]) | x["h"].eqNullSafe(m["b"]), x["i"]))
        return F.sort_array(F.array_compact(places))

    def with_places(places: Column) -> Column:
        n = F.size(places)
        gaps = F.zip_with(F.slice(places, F.lit(1), n - 1), F.slice(places, F.lit(2), n - 1),
                          lambda a, b: F.least(b - a, F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + gap)

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = F.transform(F.array(ranked), with_sorted)
    return F.get(F.transform(places, with_places), F.lit(0))


PLACED = "struct<h: bigint, i: int>"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules judge; NULL counts as an empty text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words in 8-word windows that
    the text has twice or more; and the three ratios that have adaptive limits.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_h": F.transform("_words", lambda w: F.xxhash64(w))})
    for by in (1, 2, 4):
        hashed = hashed.withColumn("_h", _shifted_pairs(F.col("_h"), by))
    repeats = F.when(F.size(F.array_distinct("_h")) < F.size("_h"), _covered_by_repeats(F.col("_h"))).otherwise(0)
    measured = hashed.withColumn("n_repeat_words", repeats.cast("long")).withColumns({
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "repeated_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "mean_word_length": F.try_divide("word_chars", "n_words")})
    # As generated columns the measures are worked out once; a later filter on plain ones would
    # be pushed below them and repeat their expressions for every use.
    return measured.select(*[c for c in docs.columns if c not in MEASURES],
                           F.inline(F.array(F.struct(*MEASURES))))


def adaptive_limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Lowest and highest accepted value of each ratio, for each language and source.

    One quantile sketch per language and source summarises every document; merged sketches
    give the limits of a language for its small sources. Limits lie ``FENCE`` quartile
    distances and a slack beyond the quartiles, so a source of one kind loses nothing.
    """
    sketches = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        *[F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in SLACK])
    sketches = shared_table(sketches, "quality-sketches")
    by_lang = sketches.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(c).alias(f"{c}_lang") for c in SLACK])
    joined = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
    limits = []
    for c, slack in SLACK.items():
        few = F.kll_sketch_get_n_double(c) < MIN_GROUP
        sketch = F.when(few, F.col(f"{c}_lang")).otherwise(F.col(c))
        some = F.kll_sketch_get_n_double(sketch) > 0
        low, high = (F.when(some, F.kll_sketch_get_quantile_double(sketch, F.lit(q))) for q in (0.25, 0.75))
        reach = FENCE * (high - low) + slack
        limits += [(low - reach).alias(f"{c}_min"), (high + reach).alias(f"{c}_max")]
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def judge_quality(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document.

    A document fails outright with under 20 words or with over 30% of its words in repeated
    windows. Others are kept unless a ratio lies outside the limits of their language and
    source. NULL languages and sources are groups of their own. Input columns named like an
    added one are replaced.
    """
    measured = measure(docs, text)
    limits = shared_table(adaptive_limits(measured, lang, source), "quality-limits")
    judged = measured.join(limits, F.col(lang).eqNullSafe(F.col("_lang"))
                           & F.col(source).eqNullSafe(F.col("_source")), "left")
    outside = F.lit(False)
    for c in SLACK:
        outside |= F.coalesce((F.col(c) < F.col(f"{c}_min")) | (F.col(c) > F.col(f"{c}_max")), F.lit(False))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words")
                                               > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~outside)
            .drop("_lang", "_source", *[f"{c}_{end}" for c in SLACK for end in ("min", "max")]))
