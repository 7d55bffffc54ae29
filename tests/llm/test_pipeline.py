"""All stages of the corpus pipeline, one after the other, on made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from roadledger.session import run_folder


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def test_stages_keep_what_they_should(spark):
    # Made-up texts: every fourth of the first 400 has an insult; then copies, a near copy, an empty and a NULL text.
    texts = [prose(i, 60) + (" zzqx wretch" * 3 if i % 4 == 0 else "") for i in range(400)]
    near = texts[1].split()
    texts += [texts[1], texts[1].replace(" ", "\n"), " ".join([*near[:30], "changed", *near[31:]]), "", None]
    folder = run_folder(spark, "test_pipeline")
    rows = [(i, text, f"s{i % 2}", "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, text_hash string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
    clean = {i for i in range(400) if i % 4}
    assert len(kept["toxicity"] & clean) > 0.98 * len(clean) and len(kept["toxicity"] & ({*range(400)} - clean)) < 5
    copies = {1, 400, 401, 402}
    assert len(kept["exact copies"] & {1, 400, 401}) == 1 and len(kept["near copies"] & copies) == 1
    assert kept["toxicity"] - copies - {403, 404} <= kept["near copies"]
    sequences = defaultdict(list)
    for r in docs.select("sequence_id", "offset", "length", (F.length("ids") / 4).alias("n")).collect():
        assert r.n == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
