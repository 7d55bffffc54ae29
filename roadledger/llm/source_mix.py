"""Mix the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import WHITE, WORD, matches, settled, whole_text, with_row_results, with_total_before

MAX_EPOCHS = 3
# Front of each word but the first, where a text can be cut without losing a character.
WORD_START = f"(?<=[^{WHITE}])(?=[{WHITE}]+[^{WHITE}])"


def source_targets(sizes: DataFrame, weights: Sequence[int], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in order of name (NULL last) take the ``weights`` in turn and share
    the size of the whole corpus by weight. No source gives more than
    ``max_epochs`` times its size. With ``level`` words per unit of weight, the
    shares are ``min(max_epochs * size, weight * level)``; the level that uses up
    the whole size is the greatest of those found by filling the sources in order
    of ``size / weight``. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
               .withColumn("most", F.col("source_size") * max_epochs))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("level_here", level)
            .withColumn("level", F.max("level_here").over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Within its source every document gets a random place from a hash of ``seed``,
    its id and its text. The sources are cut at their exact targets by running
    totals of words in that order: full epochs take every document once each, and
    the rest is taken from the front, up to a part of one document. Equal inputs
    give equal mixes.

    NULL text has no words, and NULL is a source of its own. Rows that repeat an id
    are documents of their own. Returns one row per document: ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (of its source), ``taken`` (words, repeats
    counted), and ``source``.
    """
    sizes = settled(docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
                                F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")))
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "target_source")
    placed = with_total_before(sizes, "size", ["place", "doc_id"], "source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    last = F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size"))
    return (placed.join(targets, matches(placed, targets, {"source": "target_source"}))
            .select("doc_id", "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken"), "source", "place"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: documents as often as :func:`mix_sources` takes them, with all their columns.

    A document taken in part ends after the last word taken. Documents without
    words are left out.
    """
    taken = mix_sources(docs, **settings).where("taken > 0").select("doc_id", F.col("place").alias("text_hash"), "size", "taken")
    text_hash = F.xxhash64(F.lit(settings.get("seed", 0)), "doc_id", "text")
    rows = with_row_results(docs, taken, text_hash, "mix")
    words = F.least(F.col("mix.taken") - F.col("mix_copy") * F.col("mix.size"), F.col("mix.size")).cast("int")
    pieces = F.split("text", WORD_START, words + 1)
    text = F.when(words < F.col("mix.size"), F.array_join(F.slice(pieces, 1, words), "")).otherwise(F.col("text"))
    copies = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("mix.taken") / F.col("mix.size")) - 1)
    return (rows.withColumn("mix_copy", F.explode(copies)).withColumn("text", text).select(*docs.columns))
