"""The corpus operators applied to a folder of stored tables.

Each function takes ``(spark, folder)`` and returns a DataFrame. Tokenizer
definitions are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm import (
    exact_dedup, lexical_search, near_dedup, packing, prefix_trie, quality_classifier, quality_rules, secret_scan, source_mix, token_counts, toxicity,
    url_filter,
)
from roadledger.llm.common import stored, with_package


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say the same, and which one of them to keep."""
    return exact_dedup.find_copies(stored(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How long each document is for a byte-level tokenizer."""
    return token_counts.count_tokens(stored(with_package(spark), folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    pieces = packing.pack_documents(stored(with_package(spark), folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text looks."""
    return quality_classifier.score_quality(stored(with_package(spark), folder, "documents"), stored(spark, folder, "labels"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it passes the standard policy."""
    ledger = quality_rules.rule_ledger(stored(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("standard").alias("kept"), "failures")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.score_toxicity(stored(with_package(spark), folder, "documents"), stored(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_filter.judge_urls(stored(with_package(spark), folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix by source weights takes."""
    return source_mix.mix_sources(stored(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_dedup.find_near_copies(stored(with_package(spark), folder, "documents"))


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents match each benchmark item's words best."""
    return lexical_search.search_documents(stored(with_package(spark), folder, "documents"), stored(spark, folder, "benchmark"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials."""
    found = secret_scan.scan_secrets(stored(spark, folder, "documents"))
    counts = [secret_scan.how_many("base", kind).alias(f"n_{kind}") for kind in secret_scan.FORMS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed("base"), 256).alias("base_sha256"), secret_scan.listed("spans").alias("spans"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """How conversations branch from common beginnings, and what reading those once would save."""
    return prefix_trie.prefix_trie(stored(with_package(spark), folder, "conversations"))
