"""Passages of benchmark items in documents.

Texts are compared as words: A-Z lower-cased, every ASCII character other than
letters and digits a separator. Each run of ``window`` words of an item is a
pattern, and a shorter item is one pattern as a whole. One Aho-Corasick
automaton over all patterns reads each document once, whatever the number of
patterns; spans are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BENCHMARK_BYTES = 64 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
LOWER = {c: c + 32 for c in range(65, 91)}
RESULT = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: int, end: int>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


def patterns(items: list[tuple[str | None, str | None]], window: int) -> dict[str, list[str]]:
    """Item ids by pattern, a pattern being words between single spaces."""
    found: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            found[f" {b' '.join(words[k : k + window]).decode('latin-1')} "].add("" if item is None else str(item))
    return {k: sorted(v) for k, v in found.items()}


@lru_cache(maxsize=1)
def _automaton(shared: Broadcast) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for pattern, items in shared.value.items():
        machine.add_word(pattern, (pattern.count(" ") - 1, len(pattern), items))
    machine.make_automaton()
    return machine


def _scan(machine: ahocorasick.Automaton, text: str | None) -> tuple:
    words = _words(text)
    if not words or not len(machine):
        return len(words), 0, [], []
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = list(machine.iter(line))
    if not hits:
        return len(words), 0, [], []
    ends = (np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)).tolist()
    runs: list[list[int]] = []
    for first, count in sorted({(bisect_right(ends, end - size + 1) - 1, count) for end, (count, size, _) in hits}):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], first + count)
        else:
            runs.append([first, first + count])
    at = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    spans = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in runs]
    return len(words), sum(b - a for a, b in runs), sorted({i for _, (_, _, items) in hits for i in items}), spans


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with the struct ``found`` of what it shares with the benchmark.

    ``found`` has ``n_words``, ``n_hit`` (words inside any occurrence),
    ``item_ids`` (sorted strings, each once) and ``spans`` (maximal runs of hit
    words as offsets of characters in the original text). Null and empty texts
    have no words and no hits; items without words match nothing; equal items
    all count, a null id as an empty string. With no items nothing is hit. A
    column named ``found`` is replaced; others pass as they are.

    The items' texts go to every task. Their size is checked first: above
    ``MAX_BENCHMARK_BYTES`` this raises ValueError; such a benchmark is to be
    given in parts, each of which is a call of its own.
    """
    texts = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark's texts have {size} bytes; give at most {MAX_BENCHMARK_BYTES} in one call")
    shared = docs.sparkSession.sparkContext.broadcast(patterns([tuple(r) for r in texts.collect()], window))

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = _automaton(shared)
        for texts in batches:
            yield pd.DataFrame([_scan(machine, x) for x in texts], columns=["n_words", "n_hit", "item_ids", "spans"])

    return docs.withColumn("found", scan(F.col(text_col)))
