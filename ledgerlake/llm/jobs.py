"""The corpus operators as jobs over the tables of a folder.

Each job takes a session and a folder with ``documents.parquet`` or
``pages.parquet`` and returns its whole result.  Vocabulary files lie in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    byte_pairs,
    centroid_clusters,
    fingerprints,
    language_id,
    main_text,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    token_counts,
    url_filters,
    web_archive,
)
from ledgerlake.plans.workspace import new_run_root

SEQUENCE_TOKENS = 2048
END_OF_TEXT = {"<|endoftext|>": 50256}
MODEL_TOKENS = 4096
URL_RULES = (
    url_filters.UrlRule("net", "/", "block"),
    url_filters.UrlRule("example.net", "/en/", "allow"),
    url_filters.UrlRule("example.com", "/de/", "block"),
    url_filters.UrlRule("org", "/fr/", "allow"),
)


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def pack(docs: DataFrame) -> DataFrame:
    """Packs documents into training sequences of SEQUENCE_TOKENS tokens."""
    return packing.pack_documents(
        docs, vocabulary_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS, special_tokens=END_OF_TEXT
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed training sequences."""
    return pack(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, failed rules and verdict for every document."""
    return quality_rules.judge_quality(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(pages(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and lists the records read back from the archives."""
    archives = new_run_root(spark, "web-archives")
    paths = [row.path for row in web_archive.write_archives(pages(spark, folder), archives).collect()]
    return web_archive.read_archives(spark, archives, paths).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted on two thirds of them;
    ``held_out`` marks the others, on which its accuracy can be measured."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by their urls."""
    return url_filters.judge_urls(pages(spark, folder), URL_RULES)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it stays."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes it again and gives digests of both."""
    vocabulary = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    return byte_pairs.encode_texts(documents(spark, folder), vocabulary, decoded=True).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy and how alike they are."""
    return fingerprints.compare_with_edits(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has for a sentence-piece model."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary_file("piece_bpe_32k.model"), MODEL_TOKENS)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its centroid's digest."""
    clusters = centroid_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by a model fitted on the labels of
    four fifths of them; ``held_out`` marks the others."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.fit_quality_model(docs, labels.where(~held_out))
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
