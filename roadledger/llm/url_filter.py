"""Allow or block pages by wildcard rules over their URLs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``name`` is a host and the beginning of a path; ``verdict`` is allow or block."""

    name: str
    verdict: str

    @property
    def pattern(self) -> str:
        """The rule as a wildcard pattern over ``.host/path``: subdomains before it, anything after it."""
        return f"*.{self.name}**"


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


class Patterns:
    """Wildcard patterns simulated all at once, bit by bit.

    Every pattern is a chain of states, one before its first character and one
    after each. The states of all patterns are packed into 64-bit words. A
    character moves a state on where the next one expects it (``enter``), and keeps
    it where a wildcard follows (``stay``): ``*`` stands for any characters but
    ``/``, ``**`` for any. Both are read by byte of UTF-8.
    """

    def __init__(self, patterns: Sequence[str]):
        starts, ends, enters, stays, state = [], [], [], [], 0
        for pattern in patterns:
            starts.append(state)
            for part in re.findall(rb"\*\*|.", pattern.encode(), re.DOTALL):
                if part in (b"*", b"**"):
                    stays.append((state, part == b"**"))
                else:
                    state += 1
                    enters.append((state, part[0]))
            ends.append(state)
            state += 1
        self.words = max(1, -(-state // 64))
        self.enter, self.stay = np.zeros((2, 256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.ends = [(end // 64, np.uint64(1 << end % 64)) for end in ends]
        for at, byte in enters:
            self.enter[byte, at // 64] |= np.uint64(1 << at % 64)
        for at, slash in stays:
            self.stay[:, at // 64] |= np.uint64(1 << at % 64)
            if not slash:
                self.stay[ord("/"), at // 64] &= ~np.uint64(1 << at % 64)
        for at in starts:
            self.start[at // 64] |= np.uint64(1 << at % 64)

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text and pattern, whether the pattern fits the whole text."""
        data = [text.encode() for text in texts]
        lengths = np.array([len(d) for d in data], np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins = np.cumsum(lengths[order]) - lengths[order]
        joined = np.frombuffer(b"".join(data[i] for i in order), np.uint8)
        active = np.tile(self.start, (len(data), 1))
        running = len(data)
        for step in range(int(lengths.max(initial=0))):
            while lengths[order[running - 1]] <= step:
                running -= 1
            byte, now = joined[begins[:running] + step], active[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:running] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.zeros((len(data), len(self.ends)), bool)
        for i, (word, bit) in enumerate(self.ends):
            found[order, i] = active[:, word] & bit != 0
        return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, otherwise: str = "allow") -> DataFrame:
    """The verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A to Z in lower case; the path goes on from there up to ``?``, ``#`` or the
    end. A rule fits its host and all subdomains where the path begins with the
    rule's; the longest rule wins. Without one, ``rule`` is NULL and the verdict is
    ``otherwise``. In a NULL URL or one without ``://`` host and path are empty.
    Rows are judged one by one.
    """
    by_length = sorted(rules, key=lambda rule: -len(rule.name))
    after = F.when(F.locate("://", "url") > 0, F.substring_index(F.col("url"), "://", 1))
    rest = F.coalesce(F.substring(F.col("url"), F.char_length(after) + 4, F.char_length("url")), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    urls = pages.select("page_id", host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = Patterns([rule.pattern for rule in by_length])
        for batch in batches:
            canonical = [f".{host}{path}" for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            found = patterns.match(canonical)
            first = np.where(found.any(axis=1), found.argmax(axis=1), -1) if by_length else np.full(len(canonical), -1)
            names = pa.array([by_length[i].name if i >= 0 else None for i in first], pa.string())
            verdicts = pa.array([by_length[i].verdict if i >= 0 else otherwise for i in first], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, verdicts], ["page_id", "host", "path", "rule", "verdict"])

    schema = urls.select("*", F.lit("").alias("rule"), F.lit("").alias("verdict")).schema
    for field in schema:
        field.nullable = True
    return urls.mapInArrow(judged, schema)
