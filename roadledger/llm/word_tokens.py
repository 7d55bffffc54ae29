"""Encode texts word by word, each distinct word once."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.common import Memo

BATCH_BYTES = 12_000_000
# Pieces given to the tokenizer at once. Its results take far more memory than the ids.
PIECES = 10_000
# Special tokens begin with this.
SPECIAL = "<|"


def loaded(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def ids_by_piece(definition: str) -> Memo:
    """Token ids (32-bit) by piece of text, kept for the life of a Python worker."""
    tokenizer = loaded(definition)

    def encode(pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), PIECES):
            for encoding in tokenizer.encode_batch_fast(pieces[at:at + PIECES], add_special_tokens=False):
                yield array("I", encoding.ids).tobytes()

    return Memo(encode)


def encode_joined(tokenizer, words: list[str]) -> Iterator[bytes]:
    """Token ids of each word. Many words are encoded as one text, with a zero between them to tell their ids apart."""
    zero = tokenizer.encode("0", add_special_tokens=False).ids[0]
    for at in range(0, len(words), PIECES):
        ids = np.array(tokenizer.encode_batch_fast([" 0 ".join(words[at:at + PIECES])], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(ids == zero), len(ids)).tolist()
        raw, begin = ids.tobytes(), 0
        for end in ends:
            yield raw[4 * begin:4 * end]
            begin = end + 1


@lru_cache(maxsize=2)
def ids_by_word(definition: str) -> Memo:
    """As :func:`ids_by_piece`, for byte-level tokenizers that drop spaces, lower the case and keep digits apart.

    Lower-case ASCII letters pass such a tokenizer's normalizer and splitter unchanged, so those words skip both.
    """
    whole = loaded(definition)
    letters = loaded(json.dumps(json.loads(definition) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}))

    def encode(words: list[str]) -> Iterator[bytes]:
        kinds: tuple[list[str], ...] = ([], [], [])
        for word in words:
            kinds[0 if word.isascii() and word.isalpha() and word.islower() else 2 if "0" in word or SPECIAL in word else 1].append(word)
        ids = dict(zip(kinds[0], encode_joined(letters, kinds[0])))
        ids.update(zip(kinds[1], encode_joined(whole, kinds[1])))
        ids.update((word, array("I", whole.encode(word, add_special_tokens=False).ids).tobytes()) for word in kinds[2])
        return map(ids.__getitem__, words)

    return Memo(encode)


def balanced(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of the texts of about ``max_bytes`` each; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts[at:end]
        at = end


def distinct_ids(pieces: pa.Array, known: Memo) -> pa.ListArray:
    """Token ids of each of the pieces, of which each distinct one is looked up once."""
    coded = pieces.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    known.learn(distinct)
    ids = [known[piece] for piece in distinct]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4"))).take(coded.indices)


def encode_words(words: pa.ListArray, known: Memo, parts: Callable[[pa.Array], pa.ListArray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and where each text's ids begin and end.

    ``words`` has each text's words. ``parts`` cuts words further; if it is given,
    distinct words are cut and distinct parts looked up.
    """
    if parts is None:
        tokens = distinct_ids(words.flatten(), known)
    else:
        coded = words.flatten().dictionary_encode()
        split = parts(coded.dictionary)
        of_parts = distinct_ids(split.flatten(), known)
        tokens = pa.ListArray.from_arrays(of_parts.offsets.take(split.offsets), of_parts.values).take(coded.indices)
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    return tokens.flatten().to_numpy(zero_copy_only=False), tokens.offsets.to_numpy()[offsets]
