"""Token counts that follow edits without encoding a text anew.

A text is cut into leaves of whole pre-tokens: a cut lies where a letter or digit
is followed by a space, which no pre-token spans, so the leaves' token counts add
up to the text's. A segment tree holds the sums of characters and of tokens. An
edit finds its leaves by descending the tree, encodes these anew, with a neighbour
where the edit spoiled the cut between them, and updates the sums above.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = re.compile(r".{200,}?[^\W_](?= )|.+", re.DOTALL)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: one token in base 64 and its rank on each line."""
    lines = (x.split() for x in Path(path).read_bytes().splitlines() if x)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TokenTree:
    """Leaves of a text in a segment tree with sums of characters and tokens."""

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self.count = lambda x: len(encoding.encode_ordinary(x))
        self.leaves = LEAF.findall(text) or [""]
        self.half = 1 << (len(self.leaves) - 1).bit_length()
        self.leaves += [""] * (self.half - len(self.leaves))
        self.chars = [0] * self.half + [len(x) for x in self.leaves]
        self.tokens = [0] * self.half + [self.count(x) if x else 0 for x in self.leaves]
        self.encoded = 0
        for k in range(self.half - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds the character at ``offset``, or the last one with text, and where it starts."""
        k, start = 1, 0
        while k < self.half:
            k *= 2
            if offset >= start + self.chars[k] and self.chars[k + 1]:
                start += self.chars[k]
                k += 1
        return k - self.half, start

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in the place of the characters from ``start`` to ``end``."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        first, at = self._leaf_at(start)
        last = max(first, self._leaf_at(max(start, end - 1))[0])
        region = "".join(self.leaves[first : last + 1])
        region = region[: start - at] + text + region[end - at :]
        while first and not (region.startswith(" ") and re.search(r"[^\W_]$", self.leaves[first - 1])):
            first -= 1
            region = self.leaves[first] + region
        while last + 1 < self.half and not re.search(r"[^\W_]\Z", region):
            last += 1
            region += self.leaves[last]
        self._fill(first, last, region)

    def _fill(self, first: int, last: int, region: str) -> None:
        """Share the region's pieces out to its leaves; the last leaf takes what is over."""
        pieces = LEAF.findall(region)
        room = last - first + 1
        pieces = pieces[: room - 1] + ["".join(pieces[room - 1 :])]
        self.encoded += len(region)
        touched = set()
        for k, piece in enumerate(pieces + [""] * (room - len(pieces)), first):
            self.leaves[k] = piece
            self.chars[k + self.half], self.tokens[k + self.half] = len(piece), self.count(piece) if piece else 0
            touched.add((k + self.half) // 2)
        while touched - {0}:
            for k in touched:
                self._sum(k)
            touched = {k // 2 for k in touched} - {0}


def edited_counts(
    docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", edits_col: str = "edits", pattern: str = PRE_TOKEN
) -> DataFrame:
    """``docs`` with the struct ``counted``: ``before``, ``after``, ``encoded`` and the edited ``text``.

    ``edits`` is an array of structs ``start``, ``end``, ``text`` that apply in
    their order, each to the text that the ones before it left; offsets beyond a
    text's end mean its end, and null edits or fields change nothing. ``before``
    and ``after`` are token counts, ``encoded`` is how many characters the edits
    made it encode. A null text counts as empty. A column named ``counted`` is
    replaced, others pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("before long, after long, encoded long, text string")
    def count(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("shared", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        for texts, edits in batches:
            rows = []
            for text, changes in zip(texts, edits, strict=True):
                tree = TokenTree(text or "", encoding)
                before = tree.total
                for c in changes if changes is not None else ():
                    if c and None not in (c["start"], c["end"], c["text"]):
                        tree.replace(int(c["start"]), int(c["end"]), c["text"])
                rows.append((before, tree.total, tree.encoded, tree.text))
            yield pd.DataFrame(rows, columns=["before", "after", "encoded", "text"])

    return docs.withColumn("counted", count(F.col(text_col), F.col(edits_col)))
