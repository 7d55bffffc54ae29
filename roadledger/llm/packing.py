"""Pack documents into training sequences, similar documents next to each other."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import releasing, whole_text, with_total_before, written
from roadledger.llm.word_tokens import SPECIAL, balanced, encode_words, ids_by_word

SEQUENCE_TOKENS = 2048
END_ID = 1
# Hashed document vectors have FEATURES entries; the curve runs through DIMENSIONS of 2 ** BITS cells each.
FEATURES, DIMENSIONS, BITS = 256, 4, 12
# What the tokenizer encodes apart in a lower-case ASCII word, besides runs of letters.
APART = r"('s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^a-z0-9]+)"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates (each below ``2 ** bits``).

    Skilling's method: undo the rotations of the curve from the coarsest level
    down, Gray-decode, then interleave the bits of the axes.
    """
    axes = cells.T.astype(np.int64).copy()
    n = len(axes)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            flip = (axes[i] >> level) & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axes[i]) & low)
            axes[0] ^= np.where(flip, low, swap)
            axes[i] ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((axes[i] >> level) & 1)
    return keys


@lru_cache(maxsize=1)
def directions() -> np.ndarray:
    """Fixed random directions that take a hashed document vector to the curve's dimensions."""
    return np.random.default_rng(7).normal(size=(FEATURES, DIMENSIONS))


def hashed_counts(ids: np.ndarray) -> np.ndarray:
    """How often each of FEATURES buckets is hit by the hashed token ids."""
    return np.bincount((ids * np.uint32(2654435761)) >> np.uint32(24), minlength=FEATURES).astype(np.float32)


def curve_keys(counts: np.ndarray) -> np.ndarray:
    """Curve position of each document, given its hashed token counts.

    The square roots of the counts, scaled to length 1, are projected and laid out
    on a grid from -4 to 4.
    """
    vectors = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    cells = np.clip((vectors @ directions() + 4) / 8, 0, 1 - 2.0**-BITS) * 2**BITS
    return hilbert_keys(cells.astype(np.int64), BITS)


def word_parts(words: pa.Array) -> pa.ListArray:
    """ASCII words in the parts that the tokenizer encodes apart, in lower case as it does; other words whole."""
    plain = pc.and_(pc.string_is_ascii(words), pc.invert(pc.match_substring(words, SPECIAL)))
    apart = pc.replace_substring_regex(pc.ascii_lower(words), APART, r" \1 ")
    return pc.ascii_split_whitespace(pc.if_else(plain, apart, words))


def encoded(texts: pa.Array, definition: str) -> Iterator[np.ndarray]:
    """Token ids of each text and the end id. The tokenizer drops white space, so words are encoded apart."""
    ids, ends = encode_words(pc.ascii_split_whitespace(texts), ids_by_word(definition), word_parts)
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        yield np.append(ids[begin:end], np.uint32(END_ID))


def pack_documents(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Cut all documents into sequences of 2048 tokens along a space-filling curve.

    Documents are ordered by the Hilbert curve through a projection of their
    hashed token counts, so neighbours in a sequence resemble each other. Laid end
    to end in that order they form one stream, which is cut every 2048 tokens;
    only the last sequence of all is padded. Texts are encoded once. Just the
    lengths are sorted; the token ids then join their places in the stream.

    ``tokenizer_file`` is a definition for the tokenizers library that splits at
    spaces and drops them. Each document ends with the id 1; NULL text counts as
    empty and is that id alone. Rows that repeat an id are packed one by one.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids`` (32-bit
    little-endian), ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_hash"), whole_text().alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in balanced(batch["text"]):
                ids = list(encoded(texts, definition))
                curve = curve_keys(np.stack([hashed_counts(i) for i in ids]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][at:at + len(ids)], batch["text_hash"][at:at + len(ids)], pa.array(map(len, ids), pa.int64()), pa.array(curve), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["doc_id", "text_hash", "doc_tokens", "curve", "ids"])
                at += len(ids)

    zero = F.lit(0).cast("long")
    schema = texts.select("doc_id", "text_hash", zero.alias("doc_tokens"), zero.alias("curve"), F.lit(b"").alias("ids")).schema
    tokens = written(texts.mapInArrow(lambda batches: releasing(measured(batches)), schema).withColumn("row", F.monotonically_increasing_id()), "packing")
    placed = with_total_before(tokens.select("row", "doc_tokens", "curve", "text_hash", "doc_id"), "doc_tokens", ["curve", "text_hash", "doc_id", "row"])
    stream = tokens.select("row", "doc_id", "doc_tokens", "ids").join(placed.select("row", "before"), "row")

    first, last = (F.floor(at / SEQUENCE_TOKENS) for at in (F.col("before"), F.col("before") + F.col("doc_tokens") - 1))
    pieces = stream.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    start = F.greatest(F.col("sequence_id") * SEQUENCE_TOKENS - F.col("before"), zero)
    end = F.least((F.col("sequence_id") + 1) * SEQUENCE_TOKENS - F.col("before"), F.col("doc_tokens"))
    return pieces.select("doc_id", start.alias("start"), (end - start).alias("length"),
                         F.substring("ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")).alias("ids"), "doc_tokens", "sequence_id",
                         (F.col("before") + start - F.col("sequence_id") * SEQUENCE_TOKENS).alias("offset"))
