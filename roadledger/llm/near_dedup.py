"""Near duplicates: texts whose order of words is mostly the same."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import Memo, kept_rows, settled, text_hash, whole_text

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Words are compared without case and sentence punctuation.
WORD = re.compile(r"[^\s.,;:]+")
# How many sketches a text gets, and how many shingles each of them samples. Texts
# at the limit of similarity share a sketch of 6 with a chance of 0.8 ** 6, so they
# miss all 42 once in 300,000 times. Smaller samples would match wherever two texts
# share a long passage. Short texts have too few shingles for that and get further
# sketches of 2.
SKETCHES, SAMPLED = 42, 6
SHORT_SKETCHES, SHORT_SAMPLED, SHORT_SHINGLES = 16, 2, 24
ODD = np.random.default_rng(11).integers(1 << 62, size=(2, SKETCHES + SHORT_SKETCHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def word_hashes() -> Memo:
    return Memo(lambda words: (int.from_bytes(blake2b(word.encode(errors="replace"), digest_size=8).digest(), "little") for word in words))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower()) or text.split()


def shingles(words: list[str]) -> np.ndarray:
    """Hashes of all runs of five words, in text order, each with its occurrence; a shorter text is one shingle."""
    if not words:
        return np.zeros(0, np.uint64)
    known = word_hashes()
    known.learn(set(words))
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    count, width = max(1, len(words) - SHINGLE_WORDS + 1), min(SHINGLE_WORDS, len(words))
    runs = np.zeros(count, np.uint64)
    for i in range(width):
        runs = mixed(runs + hashes[i:i + count])
    order = np.argsort(runs, kind="stable")
    ranked, place = runs[order], np.arange(count)
    first = np.append(True, ranked[1:] != ranked[:-1])
    if not first.all():
        runs[order] = mixed(ranked + (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64))
    return runs


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """One key per sketch: the shingles with the smallest hashes, in the order in which the text has them."""
    keys = []
    plans = [(0, SKETCHES, SAMPLED)] + [(SKETCHES, SHORT_SKETCHES, SHORT_SAMPLED)] * (len(runs) <= SHORT_SHINGLES)
    for begin, count, sampled in plans:
        sampled, block = min(sampled, len(runs)), max(1, 2_000_000 // max(1, len(runs)))
        for at in range(begin, begin + count if len(runs) else begin, block):
            odd = ODD[:, at:min(at + block, begin + count), None]
            smallest = np.sort(np.argpartition(runs * odd[0], sampled - 1, axis=1)[:, :sampled], axis=1)
            key = odd[1, :, 0]
            for i in range(sampled):
                key = mixed(key + runs[smallest[:, i]])
            keys.append(key)
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def aligned(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the best alignment of two shingle sequences matches enough of them.

    With ``m`` matched pairs the similarity is ``m / (len(a) + len(b) - m)``. The
    similarity asked for bounds how many shingles may stay unmatched, and thus how
    far a match can lie off the diagonal: only that band is aligned. A shingle is found
    once in a text, so the best alignment is the longest run of matches whose places
    rise in both.
    """
    total = len(a) + len(b)
    needed = SIMILARITY / (1 + SIMILARITY) * total - 1e-9
    if min(len(a), len(b)) < needed or len(np.intersect1d(a, b, assume_unique=True)) < needed:
        return False
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differ[0]) if len(differ) else shorter
    a, b = a[head:], b[head:]
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - shorter:][::-1] != b[len(b) - shorter:][::-1])
    tail = int(differ[0]) if len(differ) else shorter
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not len(a) or not len(b):
        return head + tail >= needed
    width, order = int(total - 2 * needed) + 1, np.argsort(a)
    found = order[np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)]
    matched = (a[found] == b) & (np.abs(found - np.arange(len(b))) <= width)
    ends: list[int] = []  # the smallest last place of a rising run of each length
    for place in found[matched].tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return head + tail + len(ends) >= needed


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``content`` (a hash of the words), ``n`` shingles and the sketch ``keys`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, sizes, keys = [], [], []
            for text in batch["text"].to_pylist():
                words = words_of(text)
                runs = shingles(words)
                contents.append(blake2b(" ".join(words).encode(errors="replace"), digest_size=16).digest())
                sizes.append(len(runs))
                keys.append(order_sketches(runs))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(contents, pa.binary()), pa.array(sizes, pa.int64()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_hash", "content", "n", "keys"])

    texts = docs.select("doc_id", text_hash().alias("text_hash"), whole_text().alias("text"))
    schema = texts.select("doc_id", "text_hash", F.lit(b"").alias("content"), F.lit(0).cast("long").alias("n"), F.array(F.lit(0).cast("long")).alias("keys")).schema
    return texts.mapInArrow(sketch, schema)


def with_shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``runs`` (the shingles) of the texts in ``ids`` (``id``, ``text_hash``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pa.array([shingles(words_of(text)).view(np.int64) for text in batch["text"].to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], runs], ["id", "runs"])

    texts = docs.select(text_hash().alias("text_hash"), whole_text().alias("text")).join(ids, "text_hash").select("id", "text")
    return texts.mapInArrow(run, texts.select("id", F.array(F.lit(0).cast("long")).alias("runs")).schema).dropDuplicates(["id"])


def arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[begin:end] for begin, end in zip(ends[:-1], ends[1:], strict=True))


def similar(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``id``, ``other``) whose alignment is close enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = pa.array([aligned(a, b) for a, b in zip(arrays(batch["runs"]), arrays(batch["other_runs"]), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["other"]], ["id", "other"]).filter(close)

    others = runs.select(F.col("id").alias("other"), F.col("runs").alias("other_runs"))
    return pairs.join(runs, "id").join(others, "other").select("id", "other", "runs", "other_runs").mapInArrow(check, pairs.schema)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to: ``id``, ``class_id``.

    Stars are formed in turns around the smallest neighbour of each id: its larger
    neighbours move there, then its smaller ones. What remains, once nothing moves,
    is one star per component.
    """
    edges, before = settled(links.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).where("id != other").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("id", F.col("other").alias("class_id"))
        before = state
        both = edges.unionAll(edges.select(F.col("other").alias("id"), F.col("id").alias("other")))
        centers = both.groupBy(F.col("id").alias("of")).agg(F.least(F.min("other"), F.col("of")).alias("center"))
        moved = both.join(centers, F.col("id") == F.col("of")).where("other > id").select(F.col("other").alias("id"), F.col("center").alias("other")).distinct()
        centers = moved.groupBy(F.col("id").alias("of")).agg(F.min("other").alias("center"))
        stars = moved.join(centers, F.col("id") == F.col("of"))
        edges = settled(stars.select(F.explode(F.array(F.struct("id", F.col("center").alias("other")), F.struct(F.col("other").alias("id"), F.col("center").alias("other")))).alias("e"))
                        .select("e.*").where("id != other").distinct())


def still_apart(members: DataFrame) -> DataFrame:
    """The ``members`` whose ``key`` is shared by several classes."""
    apart = members.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high").select("key")
    return members.join(apart, "key").select("key", "id", "n", "weight", "class_id", "place")


def by_rare_shingles(members: DataFrame, runs: DataFrame) -> DataFrame:
    """Group the texts among ``members`` anew, by their rarest shingles.

    Two texts with a similarity of ``s`` share at least ``s * n`` shingles of each.
    So whatever the order in which shingles are taken, they share one of the first
    ``n - s * n + 1``. Taken from the rarest on, those are hardly ever from
    passages that many texts quote. No pair is lost. ``place`` is the place of the
    shingle among those of the text.
    """
    texts = members.select("id", "n", "weight", "class_id").distinct()
    each = texts.join(runs, "id").select("id", "n", "weight", "class_id", F.explode("runs").alias("key"))
    shared = each.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    found = each.join(shared, "key").groupBy("id", "n", "weight", "class_id").agg(F.sort_array(F.collect_list(F.struct("texts", "key"))).alias("found"))
    own = F.col("n") - F.size("found")
    first = F.col("n") - F.ceil(F.lit(SIMILARITY) * F.col("n") - 1e-9) + 1
    rare = F.slice("found", F.lit(1), F.greatest(first - own, F.lit(0)).cast("int"))
    return (found.select("id", "n", "weight", "class_id", own.alias("own"), F.posexplode(F.transform(rare, lambda shingle: shingle["key"])).alias("at", "key"))
            .withColumn("place", F.col("own") + F.col("at") + 1).drop("own", "at"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Which documents are near copies of each other: ``doc_id``, ``class_id``, ``kept``.

    Texts with the same words are one text. Different texts become candidates when
    they share an order sketch: a few of their five-word shingles, drawn by
    smallest hash, in the order in which the text has them. Candidates are aligned,
    and those with a similarity of 0.8 or more are linked; a class is all that is
    linked directly or through others.

    The texts that share a sketch are not compared pair by pair. All are compared
    with the one that shares most sketches with others, usually the original of a
    family of copies, which leaves few apart. Those are grouped anew by their rare
    shingles and go on to further rounds with more texts to compare with, until
    every text left in a group has been compared with the rest or is in one class
    with it.

    ``class_id`` is the smallest id of the class, NULL if none of its documents has
    one. One document of each class is ``kept``, with that id. NULL text counts as
    empty, and all texts without words are one class. Returns one row per row of
    ``docs``.
    """
    return judged_copies(docs).select("doc_id", "class_id", "kept")


def judged_copies(docs: DataFrame) -> DataFrame:
    """What :func:`find_near_copies` returns, with the ``text_hash`` of each document.

    Texts go by the number of one of their rows, as ids may be NULL or repeated.
    """
    all_docs = settled(sketched(docs).withColumn("row", F.monotonically_increasing_id()))
    texts = all_docs.groupBy("content").agg(F.min(F.struct("row", "n", "keys", "text_hash")).alias("t"))
    groups = texts.select(F.col("t.row").alias("id"), F.col("t.n").alias("n"), F.explode("t.keys").alias("key"))
    shared = groups.groupBy("key").agg(F.count("*").alias("together")).where("together > 1")
    members = settled(groups.join(shared, "key"))
    central = members.groupBy("id").agg(F.sum("together").alias("weight"))
    waiting = settled(members.join(central, "id").select("key", "id", "n", "weight", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("place")))
    runs = settled(with_shingles(docs, all_docs.select(F.col("row").alias("id"), "text_hash").join(central, "id", "left_semi")))
    classes, leaders_each = None, 1
    while not waiting.isEmpty():
        row = F.struct("weight", "id", "n", "class_id", "place")
        leaders = settled(waiting.groupBy("key", F.pmod(F.xxhash64("class_id"), F.lit(leaders_each)).alias("part")).agg(F.max(row).alias("leader")))
        # What both texts have from the shared key on is the most they can have in common.
        most = 1 + F.least(F.col("n") - F.col("place"), F.col("leader.n") - F.col("leader.place"))
        enough = most >= SIMILARITY / (1 + SIMILARITY) * (F.col("n") + F.col("leader.n")) - 1e-9
        pairs = (waiting.join(leaders, "key").where((F.col("class_id") != F.col("leader.class_id")) & enough)
                 .select("id", F.col("leader.id").alias("other")).distinct())
        links = similar(pairs, runs)
        if classes is not None:
            links = links.unionAll(classes.select("id", F.col("class_id").alias("other")))
        classes = components(links)
        compared = leaders.select("key", F.col("leader.id").alias("id"))
        rest = waiting.join(compared, ["key", "id"], "left_anti").drop("class_id").join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
        if leaders_each == 1:
            rest = by_rare_shingles(still_apart(rest), runs)
        waiting, leaders_each = settled(still_apart(rest)), leaders_each * 8
        runs = settled(runs.join(waiting.select("id").distinct(), "id", "left_semi"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("class_id"), F.col("row").alias("kept_row"))).alias("first")
    named = all_docs.groupBy("content").agg(F.min("row").alias("id"), first)
    if classes is not None:
        named = settled(named.join(classes, "id", "left").select("content", "first", F.coalesce("class_id", "id").alias("class")))
        firsts = named.groupBy("class").agg(F.min("first").alias("class_first"))
        named = named.join(firsts, "class").select("content", F.col("class_first").alias("first"))
    return (all_docs.select("doc_id", "text_hash", "row", "content").join(named, "content")
            .select("doc_id", "text_hash", "first.class_id", (F.col("row") == F.col("first.kept_row")).alias("kept")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, with all its columns."""
    return kept_rows(docs, judged_copies(docs).select("doc_id", "text_hash", "kept"))
