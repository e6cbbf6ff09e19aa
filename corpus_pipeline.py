"""From raw documents to a training mix in vocabulary pieces, one written table per stage.

Every stage takes (spark, docs, folder), where ``docs`` has the columns of ``documents``, and
returns its result; all but the last return the same columns. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import jobs, mixing, near_dup, pii, quality
from fleetlake.session import shared_table


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.judge_quality(docs).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dup.drop_near_duplicates(docs).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = docs.withColumn("_found", pii.personal_spans(F.col("text")))
    hidden = found.withColumn("text", pii.masked(F.col("text"), F.col("_found")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: sources by weight, a document once for each copy taken."""
    return mixing.repeat_copies(mixing.mix_documents(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document of the mix as ids of vocabulary pieces."""
    return jobs.encoded(docs).select("doc_id", "source", "lang", F.size("piece_ids").alias("n_pieces"),
                                     "piece_ids", "spells_text")


STAGES = [
    ("quality_rules", reject_poor),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("vocabulary_pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, folder), name)
    return docs
