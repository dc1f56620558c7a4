"""Byte strings that occur more than once in a corpus, by sorting suffixes.

A string of ``length`` bytes counts as repeated if it starts anywhere else too,
in the same document or another. To bring equal strings to one task without
moving every suffix there, each string is filed under the smallest hash of its
``GRAM``-byte pieces: equal strings have equal smallest pieces. Neighbouring
strings mostly share theirs and travel together as one block of text.

Blocks whose piece occurs once hold nothing repeated. Equal blocks are reduced
to one with a count. In what remains, each task sorts the suffixes at which a
string starts: multikey quicksort, eight bytes at a time, to a shallow depth, then
a blind trie for each group that still agrees. Suffixes that meet in a leaf of
a trie agree over the whole length.

A short line with other surroundings in each document puts very many different
blocks under one piece. Such blocks are not sorted in one task: each string gets
a hash of its own, and equal hashes are counted across all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storage import broadcast_if_small, stored

GRAM = 32
SHALLOW = 32
STARTS_AT_ONCE = 60_000
TEXTS_AT_ONCE = 500
BROADCAST_ROWS = 200_000
BYTES_AT_ONCE = 4 << 20
SORTED_TOGETHER = 5_000
FACTOR = 0xD6E8FEB86659FD93


def _powers(factor: int) -> np.ndarray:
    """Powers of a factor from 0, modulo 2**64."""
    factors = np.full(1 << 16, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS, INVERSE = _powers(FACTOR), _powers(pow(FACTOR, -1, 1 << 64))


def blocks(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest piece of each block, and the first and last start of its strings."""
    parts = []
    for at in range(0, len(text) - length + 1, STARTS_AT_ONCE):
        codes = np.frombuffer(text, np.uint8)[at : at + STARTS_AT_ONCE + length - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * POWERS[: len(codes)], dtype=np.uint64)])
        hashes = (sums[GRAM:] - sums[:-GRAM]) * INVERSE[: len(codes) - GRAM + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0x9FB21C651E98DF25)
        placed = (hashes & ~np.uint64(0xFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        width = length - GRAM + 1
        rows = np.concatenate([placed, np.full(-len(placed) % width, ~np.uint64(0))]).reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(codes) - length + 1
        least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.concatenate([first[1:], [starts]]) - 1
        parts.append(((least[first] >> np.uint64(16)).view(np.int64), first + at, last + at))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _meeting(strings: list[bytes]) -> list[list[int]]:
    """Numbers of equal strings, by a blind trie.

    An inner node is [depth, branches by the byte there]; a leaf is [-1, numbers].
    A string goes down by single bytes, without looking at those between, and is
    compared with one leaf only; their first difference says where it branches off.
    """
    root = [-1, [0]]
    leaves = [root[1]]
    size = len(strings[0])
    for number, x in enumerate(strings[1:], 1):
        node = root
        while node[0] >= 0:
            node = node[1].get(x[node[0]]) or next(iter(node[1].values()))
        y = strings[node[1][0]]
        if x == y:
            node[1].append(number)
            continue
        depth = size - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        node = root
        while 0 <= node[0] < depth:
            node = node[1][x[node[0]]]
        leaf = [-1, [number]]
        leaves.append(leaf[1])
        if node[0] == depth:
            node[1][x[depth]] = leaf
        else:
            node[:] = [depth, {y[depth]: list(node), x[depth]: leaf}]
    return leaves


def repeated_starts(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start whether the ``length`` bytes from there also follow another one of ``starts``."""
    codes = np.frombuffer(text, np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(codes, 8)
    repeated = np.zeros(len(starts), bool)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, min(SHALLOW, length - 8), 8):
        keys = np.ascontiguousarray(words[starts[order] + depth]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((keys, group))
        order, group, keys = order[by], group[by], keys[by]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])])
        group = np.cumsum(new)
        alone = new & np.concatenate([new[1:], [True]])
        order, group = order[~alone], group[~alone]
        if not len(order):
            return repeated
    cuts = np.flatnonzero(np.diff(group)) + 1
    for members in np.split(order, cuts):
        for met in _meeting([text[s : s + length] for s in starts[members].tolist()]):
            if len(met) > 1:
                repeated[members[met]] = True
    return repeated


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of true flags as first and last place."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``id`` and ``spans`` (structs ``start``, ``end`` in bytes, may overlap) covered by repeated strings.

    ``texts`` has ``id`` and the binary ``text``. Documents without such bytes have no row.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows.iloc[k : k + TEXTS_AT_ONCE]
                found = [blocks(x, length) for x in some.text]
                piece, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
                whole = [
                    xxhash.xxh64_intdigest(x[a : b + length]) - (1 << 63)
                    for x, (_, s, e) in zip(some.text, found, strict=True)
                    for a, b in zip(s.tolist(), e.tolist(), strict=True)
                ]
                ids = np.repeat(some.id.to_numpy(), [len(x[0]) for x in found])
                yield pd.DataFrame({"id": ids, "piece": piece, "whole": np.array(whole, np.int64), "first": first, "last": last})

    cuts = texts.mapInPandas(cut, f"id {id_type}, piece long, whole long, first long, last long")
    again = cuts.groupBy("piece").agg(F.count("*").alias("times")).where("times > 1").select("piece")
    candidates = stored(cuts.join(again, "piece"), "text-blocks")
    distinct = candidates.groupBy("piece", "whole").agg(F.count("*").alias("times"), F.min(F.struct("id", "first", "last")).alias("at"))
    distinct = stored(distinct, "distinct-blocks")
    varied = distinct.groupBy("piece").agg(F.count("*").alias("kinds")).where("kinds > 1")
    varied = varied.select("piece", (F.col("kinds") > SORTED_TOGETHER).alias("crowded"))
    wanted = distinct.join(varied, "piece").groupBy("at.id").agg(F.collect_list(F.struct("piece", "whole", "at.first", "at.last", "crowded")).alias("cuts"))
    wanted = stored(wanted.withColumnRenamed("id", "of"), "wanted-blocks")

    @F.pandas_udf("array<binary>")
    def cut_out(column: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([[x[c["first"] : c["last"] + length] for c in some] for x, some in zip(column, cuts, strict=True)])

    def pieces(which: str) -> DataFrame:
        some = wanted.withColumn("cuts", F.expr(f"filter(cuts, c -> {which})")).where("size(cuts) > 0")
        hinted = broadcast_if_small(some, BROADCAST_ROWS)
        found = texts.join(hinted, texts.id == hinted.of).select(F.explode(F.arrays_zip("cuts", cut_out("text", "cuts").alias("bytes"))).alias("x"))
        return found.select("x.cuts.piece", "x.cuts.whole", "x.bytes")

    def sort_some(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows.bytes.map(len).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        starts = np.repeat(offsets - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        flags = np.split(repeated_starts(b"".join(rows.bytes), starts, length), np.cumsum(counts)[:-1])
        return pd.DataFrame({"piece": rows.piece.to_numpy(), "whole": rows.whole.to_numpy(), "runs": [_runs(x) for x in flags]})

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for rows in batches:
            if rows.empty:
                continue
            waiting.append(rows)
            size += int(rows.bytes.map(len).sum())
            if size >= BYTES_AT_ONCE:
                rows = pd.concat(waiting)
                unfinished = rows.piece == rows.piece.iloc[-1]
                if not unfinished.all():
                    yield sort_some(rows[~unfinished])
                waiting = [rows[unfinished]]
                size = int(waiting[0].bytes.map(len).sum())
        if waiting:
            yield sort_some(pd.concat(waiting))

    def hash_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows.iloc[k : k + TEXTS_AT_ONCE]
                counts = some.bytes.map(len).to_numpy() - length + 1
                hashes = [xxhash.xxh64_intdigest(x[s : s + length]) - (1 << 63) for x, n in zip(some.bytes, counts, strict=True) for s in range(n)]
                starts = np.concatenate([np.arange(n) for n in counts])
                yield pd.DataFrame({"piece": np.repeat(some.piece.to_numpy(), counts), "whole": np.repeat(some.whole.to_numpy(), counts), "start": starts, "string": np.array(hashes, np.int64)})

    runs = "array<struct<first: long, last: long>>"
    dealt = pieces("not c.crowded").repartition(tasks, "piece").sortWithinPartitions("piece")
    ordered = stored(dealt.mapInPandas(sort, f"piece long, whole long, runs {runs}"), "sorted-blocks")
    if not wanted.where("exists(cuts, c -> c.crowded)").isEmpty():
        strings = stored(pieces("c.crowded").mapInPandas(hash_strings, "piece long, whole long, start long, string long"), "block-strings")
        twice = strings.groupBy("piece", "string").agg(F.count("*").alias("times")).where("times > 1").select("piece", "string")
        met = strings.join(twice, ["piece", "string"]).groupBy("piece", "whole")
        ordered = ordered.union(met.agg(F.collect_list(F.struct(F.col("start").alias("first"), F.col("start").alias("last"))).alias("runs")))
    every = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("at.last") - F.col("at.first")).alias("last")))
    verdicts = distinct.join(ordered, ["piece", "whole"], "left").select("piece", "whole", F.when(F.col("times") > 1, every).otherwise(F.col("runs")).alias("runs"))
    hits = candidates.join(verdicts.where("size(runs) > 0"), ["piece", "whole"]).select("id", "first", F.explode("runs").alias("run"))
    span = F.struct((F.col("first") + F.col("run.first")).alias("start"), (F.col("first") + F.col("run.last") + length).alias("end"))
    return hits.groupBy("id").agg(F.collect_list(span).alias("spans"))


def without_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``removed`` (maximal spans, in bytes) and ``kept`` (the bytes that are left) of every row.

    Every byte of a repeated string goes, the first occurrence included; what is
    repeated is judged on the texts as given. A null text counts as empty, and
    texts shorter than ``length`` stay whole. Ids must be unique and not null:
    other rows stay as they are. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts.where("id is not null"), length).withColumnRenamed("id", "of")

    @F.pandas_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove(column: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, some in zip(column, found, strict=True):
            merged: list[list[int]] = []
            for a, b in sorted((s["start"], s["end"]) for s in some) if some is not None else ():
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            ends = [0, *[b for _, b in merged]]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*[a for a, _ in merged], len(text)], strict=True))
            rows.append(([{"start": a, "end": b} for a, b in merged], kept))
        return pd.DataFrame(rows, columns=["removed", "kept"])

    joined = texts.join(spans, texts.id == spans.of, "left").select("id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "spans").alias("left"))
    return joined.select("id", "n_bytes", "left.removed", "left.kept")
