"""The operators applied to the stored tables: each function takes the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    log_bilinear, mixing, near_dup, pieces, pii, quality, resampling, sharding, substring_dup, token_alignment,
    token_counts, top_k, url_filter)

SHARDS = 40
#: Longer documents don't fit the context of the model to train.
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there; shards have nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it stays."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    mixed = mixing.mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and where each span lies."""
    def line(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", pii.personal_spans(F.col("text")).alias("found"))
    certain = F.filter("found", lambda s: s["kind"].isin(*pii.CERTAIN_KINDS))
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in pii.CERTAIN_KINDS], F.sha2(line(certain), 256).alias("base_sha256"),
                        line(F.col("found")).alias("spans"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the language model finds every document, beside plain word frequencies."""
    return log_bilinear.score_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has."""
    parsed = substring_dup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one that stays."""
    return near_dup.near_duplicates(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", top_k.whole_vector(F.col("embedding")).alias("vector"))
    return top_k.top_inner_products(vectors, F.col("vec_id") % 100 == 0, 10)


def text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of vocabulary pieces, and whether they spell the text again.

    The vocabulary is the model file in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encoded(docs).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "spells_text")


def encoded(docs: DataFrame) -> DataFrame:
    """Add ``piece_ids`` and ``spells_text``."""
    return pieces.add_checked_pieces(docs, pieces.read_vocabulary(tokenizer_file("piece_bpe_32k.model")))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies cut every document, and how usual the links between their tokens are."""
    return token_alignment.align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether that is too many for one context."""
    n_tokens = token_counts.token_count(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = read_table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank if it is drawn for that."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, and the rule that says so."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")
