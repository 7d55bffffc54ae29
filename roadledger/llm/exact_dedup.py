"""Exact duplicates: texts that are equal once white space is deleted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import WHITE, kept_rows, matches, settled, text_hash, whole_text


def content_hash(text: Column) -> Column:
    """128 bits that stand for a text's content."""
    return F.unhex(F.md5(text))


def find_copies(docs: DataFrame, content_key: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Which document each document is a copy of.

    Texts are grouped by a 128-bit hash of their content. The texts of every
    group with more than one row are then compared byte by byte; should two
    different texts share a hash, the rows of that hash are grouped by the whole
    text instead. Only hashes are shuffled, but for the texts to be compared, and
    both the comparison and the choice combine copies before the shuffle, so that
    a text with any number of copies stays cheap.

    Of equal texts the one with the most code points stays (as stored, white
    space included), then the smallest ``doc_id``, a NULL id last. NULL text
    counts as empty, and all empty texts are copies of each other. Rows that
    repeat a ``doc_id`` are counted one by one but stay or go together.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the content).
    """
    return (grouped_copies(docs, content_key)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def grouped_copies(docs: DataFrame, content_key: Callable[[Column], Column] = content_hash) -> DataFrame:
    """What :func:`find_copies` is made from, with the ``text_hash`` of each document and ``keep_hash``, that of the one to keep."""
    content = F.regexp_replace(whole_text(), f"[{WHITE}]+", "")
    keyed = settled(docs.select("doc_id", content_key(content).alias("key"), F.sha2(content, 256).alias("text_sha256"),
                                F.char_length(whole_text()).alias("n_chars"), text_hash().alias("text_hash")))
    repeated = keyed.groupBy("key").count().where("count > 1").select(F.col("key").alias("repeated_key"))
    suspects = keyed.join(repeated, keyed["key"] == repeated["repeated_key"]).select(F.col("doc_id").alias("suspect_id")).distinct()
    compared = docs.select("doc_id", content.alias("content"))
    compared = compared.join(suspects, matches(compared, suspects, {"doc_id": "suspect_id"}), "left_semi")
    clashes = settled(compared.groupBy(content_key(F.col("content")).alias("key"))
                      .agg(F.min("content").alias("first"), F.max("content").alias("last"))
                      .where("first != last").select(F.col("key").alias("clash_key")))
    if not clashes.isEmpty():
        exact = docs.select("doc_id", content_key(content).alias("key"), F.sha2(content, 256).alias("text_sha256"),
                            F.char_length(whole_text()).alias("n_chars"), text_hash().alias("text_hash"), F.encode(content, "UTF-8").alias("content"))
        keyed = (exact.join(clashes, exact["key"] == clashes["clash_key"], "left")
                 .withColumn("key", F.when(F.col("clash_key").isNull(), F.col("key")).otherwise(F.concat("key", "content")))
                 .drop("clash_key", "content"))
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    groups = keyed.groupBy(F.col("key").alias("group_key")).agg(best["id"].alias("keep_id"), best["hash"].alias("keep_hash"), F.count("*").alias("group_size"))
    return keyed.join(groups, keyed["key"] == groups["group_key"])


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each content, with all its columns: the one that :func:`find_copies` names, also where ids are NULL or repeated."""
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_hash") == F.col("keep_hash"))
    return kept_rows(docs, grouped_copies(docs).select("doc_id", "text_hash", kept.alias("kept")))
