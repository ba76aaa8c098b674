"""From raw documents to packed training sequences.

The stages drop documents in no recognisable language, then those that break
the quality rules, then all but one of each group of near-duplicates, and pack
the rest.  Every stage works on all that its predecessor kept, which is stored
in between, so a lost executor never takes a stage back to the raw documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import jobs, language_id, near_duplicates, quality_rules
from ledgerlake.plans.workspace import new_run_root

#: A text needs at least this share of its words in one language.
LEAST_SHARE = 0.3
#: Overlap in percent of their runs of words from which on two texts are near-duplicates.
ALIKE_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents whose language can be told."""
    model = language_id.fit_language_model(docs)
    return docs.where(language_id.language_of(docs, model)["score"] >= LEAST_SHARE)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that break no quality rule."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs, percent=ALIKE_PERCENT)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return jobs.pack(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents of a folder."""
    docs, folder = jobs.documents(spark, sf_dir), new_run_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
