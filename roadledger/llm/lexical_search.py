"""Ranked lexical search: the documents that match each item's words best."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import packed, unpacked, whole_text, with_bytes, written
from roadledger.llm.word_tokens import balanced

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII. Only A-Z lose their case.
TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# How much a document's length counts against it, in percent.
LENGTH_SHARE = 25
# Bytes of the documents that share one tree, and characters of the items searched at once.
TREE_BYTES = 8_000_000
ITEM_CHARS = 4_000_000
# Document ranges opened at once, best first.
OPENED = 64
NO_ID = np.iinfo(np.int64).max


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in turn, and the number of the text that each is from."""
    split = pc.split_pattern(with_bytes(texts, TERM_BYTES), " ")
    words, text = split.flatten(), np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(words, "")
    return words.filter(real), text[real.to_numpy(zero_copy_only=False)]


def interleaved(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """One number per cell whose bits are those of its row and its column in turn."""

    def spread(x: np.ndarray) -> np.ndarray:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            x = (x | (x << shift)) & mask
        return x

    return spread(rows.astype(np.int64)) << 1 | spread(columns.astype(np.int64))


class ImpactTree:
    """A quadtree over terms (rows) and documents (columns) that knows the greatest impact in each of its cells.

    Cells without an entry are not stored: they are all node 0, whose impact is 0.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_rows: int):
        self.depth = int(max(n_rows - 1, columns.max(initial=0))).bit_length()
        codes = interleaved(rows, columns)
        order = np.argsort(codes)
        codes, best = codes[order], impacts[order]
        bests, quarters, first = [np.zeros(1, np.int64), best], [np.zeros((1 + len(best), 4), np.int32)], 1
        for _ in range(self.depth):
            quarter, codes = codes & 3, codes >> 2
            new = np.append(True, codes[1:] != codes[:-1])[:len(codes)]
            cells, starts = np.zeros((np.count_nonzero(new), 4), np.int32), np.flatnonzero(new)
            cells[np.cumsum(new) - 1, quarter] = first + np.arange(len(codes))
            first += len(codes)
            codes, best = codes[starts], np.maximum.reduceat(best, starts) if len(starts) else best
            bests.append(best)
            quarters.append(cells)
        self.best, self.quarters = np.concatenate(bests), np.concatenate(quarters)
        self.top = len(self.best) - 1

    def search(self, rows: np.ndarray, repeats: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the greatest sums over ``rows``, and the sums: all that can be among the ``count`` best and reach ``least``.

        The paths of all rows go down together, one range of columns at a time. The
        maxima of its cells bound what any column in a range can reach, so ranges are
        opened from the highest bound on, and left closed below the best found.
        """
        level, start, nodes = np.zeros(1, np.int64), np.zeros(1, np.int64), np.full((1, len(rows)), self.top)
        bound = self.best[nodes] @ repeats
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            order = np.argpartition(-bound, OPENED - 1) if len(bound) > OPENED else np.arange(len(bound))
            now, later = order[:OPENED], order[OPENED:]
            single = now[level[now] == self.depth]
            if len(single):
                columns, sums = np.append(columns, start[single]), np.append(sums, bound[single])
                if len(sums) >= count:
                    least = max(least, int(np.partition(sums, len(sums) - count)[len(sums) - count]))
            now = now[level[now] < self.depth]
            height = self.depth - 1 - level[now]
            row_half = 2 * (rows[None, :] >> height[:, None] & 1)
            halves = [self.quarters[nodes[now], row_half + side] for side in (0, 1)]
            level = np.concatenate([level[later], level[now] + 1, level[now] + 1])
            start = np.concatenate([start[later], start[now], start[now] + (1 << height)])
            opened = np.concatenate(halves)
            bound, nodes = np.append(bound[later], self.best[opened] @ repeats), np.concatenate([nodes[later], opened])
            able = bound >= least
            level, start, nodes, bound = level[able], start[able], nodes[able], bound[able]
        able = sums >= least
        return columns[able], sums[able]


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items as ``(item_id, text)``, in blocks that are small enough to send to every task."""
    block, chars = [], 0
    for row in items.select("item_id", whole_text().alias("text")).toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1]) + 100
        if chars > ITEM_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Documents in blocks: ``ids``, ``sizes`` (terms of each), and how many ``times`` the document ``at`` a place has each of the ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in balanced(batch["text"], TREE_BYTES):
                words, text = terms_of(texts)
                term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()
                pairs, times = np.unique(text[term >= 0] * len(vocabulary) + term[term >= 0], return_counts=True)
                numbers = (np.bincount(text, minlength=len(texts)), pairs % max(1, len(vocabulary)), pairs // max(1, len(vocabulary)), times)
                ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch["doc_id"].slice(begin, len(texts)))
                begin += len(texts)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([packed(n)], pa.binary()) for n in numbers)], ["ids", "sizes", "terms", "at", "times"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), whole_text().alias("text"))
    schema = texts.select(F.array("doc_id").alias("ids"), *[F.lit(b"").alias(c) for c in ("sizes", "terms", "at", "times")]).schema
    return written(texts.mapInArrow(count, schema), "search_blocks")


def totals(blocks: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term is, then how many documents have a term, then how many terms all of them have."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for terms, sizes in zip(batch["terms"].to_pylist(), batch["sizes"].to_pylist(), strict=True):
                sizes = unpacked(sizes)
                total[:n_terms] += np.bincount(unpacked(terms), minlength=n_terms)
                total[n_terms:] += np.count_nonzero(sizes), sizes.sum(dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(n_terms + 2), pa.int32()), pa.array(total)], ["number", "total"])

    found, result = blocks.select("terms", "sizes").mapInArrow(add, "number int, total long").groupBy("number").agg(F.sum("total")).collect(), np.zeros(n_terms + 2, np.int64)
    for number, total in found:
        result[number] = total
    return result


def best_of_tasks(blocks: DataFrame, items: list[tuple], item_terms: list[tuple[np.ndarray, np.ndarray]], total: np.ndarray, count: int, schema) -> DataFrame:
    """The best documents of each task for every item. A task's later trees start from the scores reached in its earlier ones."""
    held, n_docs, n_words = total[:-2], int(total[-2]), max(1, int(total[-1]))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for row in range(len(batch)):
                ids = batch["ids"][row].values.to_numpy()
                sizes, terms, at, times = (unpacked(batch[c][row].as_py()).astype(np.int64) for c in ("sizes", "terms", "at", "times"))
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * n_docs // n_words
                tree = ImpactTree(terms, at, weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[at])), len(held))
                for item, (rows, repeats) in enumerate(item_terms):
                    top_ids, top = best[item]
                    found, scores = tree.search(rows, repeats, count, max(1, int(top[-1])) if len(top) == count else 1)
                    top_ids, top = np.append(top_ids, ids[found]), np.append(top, scores)
                    order = np.lexsort((top_ids, -top))[:count]
                    best[item] = top_ids[order], top[order]
        numbers = np.repeat(np.arange(len(items)), [len(top) for _, top in best])
        columns = [pa.array(numbers, pa.int32()), *(pa.array(np.concatenate([b[i] for b in best]) if best else [], pa.int64()) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    hits = blocks.mapInArrow(search, "item int, doc_id long, score long")
    numbered = blocks.sparkSession.createDataFrame([(i, *item) for i, item in enumerate(items)], schema).drop("text")
    return hits.join(F.broadcast(numbered), "item")


def search_documents(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` best documents for each item's text: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document scores for each of the item's terms that it has, repeats included:
    more for rare terms, less for each further occurrence and in long documents
    (BM25, in whole numbers). Equal scores rank by ``doc_id``, NULL last.

    Documents are counted once, in blocks. Each block becomes an
    :class:`ImpactTree`, where all terms of an item are followed at once and ranges
    of documents that can't reach the best are never opened. Items are sent to the
    documents in blocks of bounded size, however many there are.

    Every row of ``docs`` is a document, also where ids repeat, and every row of
    ``items`` is searched for by itself. NULL or empty texts match nothing.
    """
    spark, hits = docs.sparkSession, None
    schema = items.select(F.lit(0).alias("item"), "item_id", F.lit("").alias("text")).schema
    for number, block in enumerate(item_blocks(items)):
        words, item = terms_of(pa.array([text for _, text in block], pa.string()))
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy()
        item_terms = [np.unique(codes[item == i], return_counts=True) for i in range(len(block))]
        counted = term_counts(docs, coded.dictionary)
        found = best_of_tasks(counted, block, item_terms, totals(counted, len(coded.dictionary)), count, schema)
        found = found.withColumn("item", F.struct(F.lit(number), "item"))
        hits = found if hits is None else hits.unionAll(found)
    if hits is None:
        return spark.createDataFrame([], items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
