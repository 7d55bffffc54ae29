"""Score texts for toxicity with one language model of toxic and one of ordinary writing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import Memo, packed, placed_by, releasing, releasing_groups, settled, text_hash, unpacked, whole_text, with_bytes
from roadledger.llm.labels import fit_logistic, fold

# Letters of a gram, with the marks of a word's begin and end.
ORDER, BEGIN, END = 5, "^", "$"
DISCOUNT = 0.75
# A word counts as evidence by how far its log-likelihood ratio exceeds this.
MARGIN = 2.0
CALIBRATION_FOLD = 4
# Bytes of the texts that look up their grams together.
BLOCK_BYTES = 8_000_000
# Odd factor of the hash that tells grams apart within a block.
MIX = np.uint64(0x9E3779B97F4A7C15)


def but_last(gram: str) -> Column:
    return F.substring(F.col(gram), F.lit(1), F.char_length(gram) - 1)


def shared_backoff(grams: DataFrame) -> DataFrame:
    """Kneser-Ney probability of each gram's last letter after a context shorter by one: ``gram``, ``lower``.

    Both classes together give these. A gram counts once for each different letter
    in front of it, not for each time it occurs.
    """
    length = F.char_length("gram")
    endings = grams.select(F.explode(F.transform(F.sequence(F.lit(1), length), lambda at: F.substring(F.col("gram"), at, length))).alias("ending")).distinct()
    fronts = settled(endings.where(F.char_length("ending") > 1).groupBy(F.expr("substring(ending, 2)").alias("ending")).agg(F.count("*").alias("fronts"))
                     .withColumn("context", but_last("ending")))
    contexts = fronts.groupBy(F.col("context").alias("of")).agg(F.sum("fronts").alias("total"), F.count("*").alias("kinds"))
    steps = (fronts.join(contexts, F.col("context") == F.col("of"))
             .select("ending", ((F.col("fronts") - DISCOUNT) / F.col("total")).alias("own"), (DISCOUNT * F.col("kinds") / F.col("total")).alias("rest")))
    single = 1 / max(1, fronts.where("context = ''").count())
    chains = grams.select("gram", F.explode(F.sequence(F.lit(1), length - 1)).alias("size")).withColumn("ending", F.expr("right(gram, size)"))
    chained = chains.join(steps, "ending").groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("size", "own", "rest"))).alias("chain"))
    return chained.select("gram", F.aggregate("chain", F.lit(single), lambda lower, step: step["own"] + step["rest"] * lower).alias("lower"))


def log_ratios(grams: DataFrame) -> DataFrame:
    """Log of toxic over ordinary probability of each gram's last letter after the others: ``gram``, ``ratio``.

    Each class has its own discounted counts and backs off to the shared ones. A
    gram seen in neither class backs off in both, which leaves the ratio of the
    backoff weights; it is stored under the context and a space.
    """
    classes = ("toxic", "ordinary")
    seen = [F.sum(c).alias(f"{c}_total") for c in classes] + [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes]
    contexts = grams.groupBy(but_last("gram").alias("context")).agg(*seen)
    for c in classes:
        backoff = F.when(F.col(f"{c}_total") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0)
        contexts = contexts.withColumn(f"{c}_backoff", backoff)
    contexts = settled(contexts)

    def likelihood(c: str) -> Column:
        own = F.when(F.col(c) > 0, (F.col(c) - DISCOUNT) / F.col(f"{c}_total")).otherwise(0.0)
        return own + F.col(f"{c}_backoff") * F.col("lower")

    known = grams.join(shared_backoff(grams), "gram").withColumn("context", but_last("gram")).join(contexts, "context")
    unseen = contexts.select(F.concat("context", F.lit(" ")).alias("gram"), F.log(F.col("toxic_backoff") / F.col("ordinary_backoff")).alias("ratio"))
    return known.select("gram", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio")).unionAll(unseen)


LINE_WHITE = bytes.maketrans(b"\t\n\x0b\f\r", b" " * 5)


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, the number of each word in turn, and how many words each text has.

    Words stay Arrow buffers, as Python strings would take several times the memory.
    Texts are split at every single space; what lies between two of them is an empty word.
    """
    split = pc.split_pattern(texts, " ")
    coded = split.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), pc.list_value_length(split).to_numpy()


def grams_of(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The grams that end at each letter of each word and at its end: their numbers in turn, how many each word has, and all distinct ones."""
    chars = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    text = BEGIN + (END + BEGIN).join(vocabulary.to_pylist()) + END
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    place = (np.arange(len(letters)) - np.repeat(np.cumsum(chars + 2) - chars - 2, chars + 2)).astype(np.int32)
    keys = np.zeros(len(letters), np.uint64)
    for back in range(ORDER - 1, -1, -1):
        keys *= MIX
        keys[back:] += np.where(place[back:] >= back, letters[:len(letters) - back] + np.uint32(1), np.uint32(0))
    ends = np.flatnonzero((place > 0) & np.repeat(chars > 0, chars + 2))
    numbers = pa.array(keys[ends]).dictionary_encode().indices.to_numpy()
    firsts = ends[np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1) > 0)]
    begins = firsts - np.minimum(place[firsts], ORDER - 1)
    return numbers, np.where(chars > 0, chars + 1, 0), [text[begin:end + 1] for begin, end in zip(begins.tolist(), firsts.tolist(), strict=True)]


def contexts_of(grams: list[str]) -> pa.DictionaryArray:
    """What stands for each gram if no labelled text has it."""
    return pa.array([gram[:-1] + " " for gram in grams], pa.string()).dictionary_encode()


def in_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks, with words as numbers that hold within the block.

    ``words`` has the words of all documents one after the other (``sizes``: how many
    each has), in order of number and as differences, which compress well.
    ``vocabulary`` has the distinct words. Blocks are stored where their number's hash
    puts them, so that what is found out about them later comes to them.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        Memo.forget()
        for batch in batches:
            texts = with_bytes(batch["text"], LINE_WHITE)
            ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK_BYTES
            starts = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])).tolist() if len(ends) else []
            for begin, end in zip(starts, [*starts[1:], len(ends)], strict=True):
                vocabulary, words, sizes = word_codes(texts.slice(begin, end - begin))
                words = np.concatenate([np.sort(text) for text in np.split(words, np.cumsum(sizes)[:-1])])
                binary = {"sizes": packed(sizes), "words": packed(np.diff(words, prepend=0)), "vocabulary": pa.compress(" ".join(vocabulary.to_pylist()).encode(), "zstd", asbytes=True)}
                columns = {c: batch[c].slice(begin, end - begin) for c in ("doc_id", "held_out", "text_hash")}
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([b], pa.binary()) for b in binary.values())], [*columns, *binary])

    texts = docs.select("doc_id", (fold() == 0).alias("held_out"), text_hash().alias("text_hash"), F.lower(whole_text()).alias("text"))
    schema = texts.select(*[F.array(c).alias(c) for c in ("doc_id", "held_out", "text_hash")],
                          *[F.lit(b"").alias(c) for c in ("sizes", "words", "vocabulary")]).schema
    return placed_by("block", texts.mapInArrow(lambda batches: releasing(spell(batches)), schema).withColumn("block", F.monotonically_increasing_id()))


def spelt(vocabulary: bytes) -> pa.Array:
    """The distinct words of a block."""
    return pa.array(pa.CompressedInputStream(pa.BufferReader(vocabulary), "zstd").read().decode().split(" "), pa.string())


def words_in(block: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """How many words each document of a block has, their numbers, and the distinct words."""
    return unpacked(block["sizes"][0].as_py()), np.cumsum(unpacked(block["words"][0].as_py())), spelt(block["vocabulary"][0].as_py())


def wanted_grams(blocks: DataFrame) -> DataFrame:
    """All that the words' ratios depend on, per block: ``of_block``, ``at``, ``gram``."""

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, vocabulary in zip(batch["block"], batch["vocabulary"], strict=True):
                grams = grams_of(spelt(vocabulary.as_py()))[2]
                wanted = pa.concat_arrays([pa.array(grams, pa.string()), contexts_of(grams).dictionary])
                yield pa.RecordBatch.from_arrays([pa.repeat(block, len(wanted)), pa.array(np.arange(len(wanted), dtype=np.int32)), wanted], ["of_block", "at", "gram"])

    return blocks.select("block", "vocabulary").mapInArrow(lambda batches: releasing(list_grams(batches)), "of_block long, at int, gram string")


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of as many of the ``values`` in turn as ``sizes`` says."""
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), values, len(sizes))


def gram_counts(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """All letter grams of the labelled texts: ``gram``, ``toxic``, ``ordinary`` (occurrences in texts of each class).

    Only ids and labels (``doc_id``, ``label``) are matched; the texts' words are counted where they lie.
    """
    places = blocks.select(F.col("block").alias("of_block"), F.posexplode("doc_id").alias("at", "doc_id")).join(labels, "doc_id").select("of_block", "at", "label")

    def count(block: pa.Table, places: pa.Table) -> pa.Table:
        sizes, words, vocabulary = words_in(block)
        of_words = np.stack([np.bincount(words, np.repeat(np.bincount(places["at"].to_numpy(), of_class, len(sizes)), sizes), len(vocabulary))
                             for of_class in (places["label"].to_numpy(), 1 - places["label"].to_numpy())])
        labelled = of_words.any(axis=0)
        numbers, lengths, grams = grams_of(vocabulary.filter(pa.array(labelled)))
        counts = [np.bincount(numbers, np.repeat(of_class[labelled], lengths), len(grams)).astype(np.int64) for of_class in of_words]
        return pa.table([pa.array(grams, pa.string()), *counts], ["gram", "toxic", "ordinary"])

    labelled = blocks.select("block", "sizes", "words", "vocabulary").join(places.select(F.col("of_block").alias("block")).distinct(), "block", "left_semi")
    counted = labelled.groupBy("block").cogroup(places.groupBy("of_block")).applyInArrow(releasing_groups(count), "gram string, toxic long, ordinary long")
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def text_features(docs: DataFrame, blocks: DataFrame, ratios: DataFrame) -> DataFrame:
    """Evidence per word and per square root of the words: ``doc_id``, ``held_out``, ``text_hash``, ``a``, ``b``."""
    found = wanted_grams(blocks).join(ratios, "gram").select("of_block", "at", F.col("ratio").cast("float").alias("ratio"))

    def features(block: pa.Table, found: pa.Table) -> pa.Table:
        rows = [block[c].combine_chunks().flatten() for c in ("doc_id", "held_out", "text_hash")]
        sizes, words, vocabulary = words_in(block)
        numbers, lengths, grams = grams_of(vocabulary)
        contexts = contexts_of(grams)
        ratio = np.full(len(grams) + len(contexts.dictionary), np.nan)
        ratio[found["at"].to_numpy()] = found["ratio"].to_numpy()
        backoff = np.nan_to_num(ratio[len(grams):])[contexts.indices.to_numpy()]
        ratio = np.where(np.isnan(ratio[:len(grams)]), backoff, ratio[:len(grams)])
        evidence = np.maximum(0, sums(ratio[numbers], lengths) - MARGIN)
        total = sums(evidence[words], sizes)
        return pa.table([*rows, np.log1p(10 * total / sizes), np.log1p(total / np.sqrt(sizes))], ["doc_id", "held_out", "text_hash", "a", "b"])

    schema = docs.select("doc_id", F.lit(True).alias("held_out"), F.lit(b"").alias("text_hash"), F.lit(0.0).alias("a"), F.lit(0.0).alias("b")).schema
    return blocks.groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(releasing_groups(features), schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_calibration: int = 5_000) -> DataFrame:
    """How likely each whole text is toxic: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Two Kneser-Ney models of the letters in words, one of toxic and one of ordinary
    texts, are compared word by word. They share the counts they back off to, so a
    rare expression says little for either side. What a text's words exceed a margin
    by is set against its length, and a logistic model turns that into ``score``;
    ``predicted`` is 1 from 0.5 on.

    The language models count every gram of all labelled documents outside the
    held-out fold, but for a random draw of at most ``max_calibration`` from one
    other fold: the logistic model is fitted to those, and needs texts that the
    language models haven't seen. The counts stay a distributed table. Documents
    look their grams up in blocks, so that common grams are joined once per block.

    All documents are scored, by their text alone. NULL text counts as empty and gets the score of a text
    without evidence; without labels of both kinds every score is 0.
    """
    return text_scores(docs, labels, max_calibration).drop("text_hash")


def text_scores(docs: DataFrame, labels: DataFrame, max_calibration: int = 5_000) -> DataFrame:
    """What :func:`score_toxicity` returns, with the ``text_hash`` of each document."""
    usable = labels.where((fold() != 0) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("label"))
    drawn = settled(usable.where(fold() == CALIBRATION_FOLD).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_calibration))
    counted = usable.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_anti")
    blocks = in_blocks(docs)
    features = settled(text_features(docs, blocks, settled(log_ratios(settled(gram_counts(blocks, counted))))))

    known = np.array([tuple(row) for row in features.join(F.broadcast(drawn), "doc_id").select("label", "a", "b").collect()], float).reshape(-1, 3)
    both = len(set(known[:, 0])) == 2
    a, b, constant = (fit_logistic(known[:, 1:], known[:, 0], penalty=0.01) if both else np.array([0.0, 0.0, -30.0])).tolist()
    evidence = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), a * F.col("a") + b * F.col("b") + constant))
    return features.select("doc_id", "text_hash", "held_out", (1 / (1 + F.exp(-evidence))).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
