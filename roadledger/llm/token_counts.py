"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import whole_text
from roadledger.llm.word_tokens import balanced, encode_words, ids_by_piece

# A space in front of anything but white space. A byte-level tokenizer always
# begins a word with it, so texts can be cut there without changing their tokens.
SAFE_CUT = re.compile(r"(?= \S)")
# Spaces that are none: more white space or the end follows.
OTHER_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}]|\pZ|$)"
MARK = "\x1f"


def pieces(texts: pa.Array) -> pa.ListArray:
    """The texts in pieces that can be encoded apart: mostly words with the space before them."""
    plain = pc.invert(pc.or_(pc.match_substring_regex(texts, OTHER_SPACE), pc.match_substring(texts, MARK)))
    if pc.all(plain).as_py():
        return pc.split_pattern(pc.replace_substring(texts, " ", MARK + " "), MARK)
    return pa.array([SAFE_CUT.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))


def token_lengths(texts: pa.Array, definition: str) -> np.ndarray:
    """Tokens of each text. Batches of about equal size are encoded one after the other."""
    counts = [np.zeros(0, np.int64)]
    for batch in balanced(texts):
        plain = pc.match_substring_regex(batch, OTHER_SPACE)
        lengths = np.zeros(len(batch), np.int64)
        for kind in (True, False):
            at = np.flatnonzero(plain.to_numpy(zero_copy_only=False) == kind)
            if len(at):
                lengths[at] = np.diff(encode_words(pieces(batch.take(pa.array(at))), ids_by_piece(definition))[1])
        counts.append(lengths)
    return np.concatenate(counts)


def count_tokens(docs: DataFrame, tokenizer_file: str | Path, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``tokenizer_file`` is a byte-level BPE definition for the tokenizers library;
    it is read here and sent to the executors. No special tokens are added, those
    inside a text count as the library reads them, and nothing is truncated. NULL
    text counts as empty: 0 bytes and 0 tokens. Each row is counted by itself, so
    repeated rows and ids are fine.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), whole_text().alias("text"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(token_lengths(batch["text"], definition))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    schema = texts.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema
    return texts.mapInArrow(lengths, schema).withColumn("over_limit", F.col("n_tokens") > limit)
