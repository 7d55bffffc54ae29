"""From raw documents to packed training sequences.

``STAGES`` are applied in order, each to all that the one before has kept. Every
result is written to the shared work folder and read again, so a stage never
repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm import exact_dedup, near_dedup, packing, source_mix, toxicity
from roadledger.llm.common import stored, text_hash, with_package
from roadledger.llm.queries import tokenizer_file
from roadledger.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the toxicity model doesn't reject."""
    scores = toxicity.text_scores(docs, stored(with_package(spark), sf_dir, "labels"))
    toxic = scores.where("predicted = 1").select(F.col("text_hash").alias("toxic_hash")).distinct()
    return docs.join(toxic, text_hash() == F.col("toxic_hash"), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of the documents that say exactly the same."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    with_package(spark)
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: pieces of documents with their token ids."""
    with_package(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = stored(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
