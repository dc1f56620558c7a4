"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits. Every run of ``shingle_words`` words (A-Z
lower-cased, joined by one space, repeats included) is hashed with XXH64, seed
42; a bit is set if more than half of these hashes have it set.

Two fingerprints that differ in at most ``max_distance`` of ``max_distance + 3``
blocks of bits have three whole blocks in common. So all that agree in three
blocks form a group, and linked fingerprints meet in at least one.

* Groups of up to ``COMPARED_MEMBERS`` are compared pair by pair.
* Groups of up to ``SEARCHED_MEMBERS`` are searched from member to member: each
  takes those within the distance that no earlier one took. So a group gives
  fewer links than it has members.
* Members of larger groups meet in the middle: each emits every value within
  half the distance, and those that emit the same value are within the whole
  distance of one another. They are linked by a chain, never by all their pairs.
  One value has at most as many emitters as a ball has values (2,081 for a
  distance of 4).

A fingerprint counts once, however many documents are copies. It has at most 35
groups for a distance of 4, whatever their size, so rows grow with the number of
fingerprints and not with the square of a group. Nor do comparisons: a
fingerprint has at most ``SEARCHED_MEMBERS`` in each of its groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.components import components
from shoplytics.llm.storage import stored

BITS = 64
SHARED_BLOCKS = 3
#: Fingerprints that agree in these blocks are compared pair by pair up to this number.
COMPARED_MEMBERS = 8
#: Larger groups are searched in one piece up to this number. Comparing a fingerprint with so many others
#: takes less time than shuffling the 2,081 values around it.
SEARCHED_MEMBERS = 10_000
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[k : k + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (signed long) of every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("binary")).alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _agreement_keys(max_distance: int) -> str:
    """SQL array with a hash of the chosen bits for each choice of blocks in which linked fingerprints can agree."""
    n_blocks = max_distance + SHARED_BLOCKS
    blocks = [sum(1 << bit for bit in range(BITS) if bit * n_blocks // BITS == k) for k in range(n_blocks)]
    masks = map(sum, combinations(blocks, SHARED_BLOCKS))
    return f"array({', '.join(f'xxhash64({k}, fingerprint & {_signed(mask)}L)' for k, mask in enumerate(masks))})"


def agreeing(prints: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint``, ``key`` and ``members`` of each group of two or more that agree in three blocks."""
    keyed = prints.select("fingerprint", F.explode(F.expr(_agreement_keys(max_distance))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return keyed.join(stored(sizes, "shared-blocks"), "key").select("fingerprint", "key", "members")


def _compared_links(groups: DataFrame, max_distance: int) -> DataFrame:
    """All links within groups of at most ``COMPARED_MEMBERS``."""
    in_group = Window.partitionBy("key").orderBy("fingerprint")
    earlier = F.array(*[F.lag("fingerprint", k).over(in_group) for k in range(1, COMPARED_MEMBERS)])
    near = F.filter(earlier, lambda a: F.bit_count(a.bitwiseXOR(F.col("fingerprint"))) <= max_distance)
    return groups.select("fingerprint", near.alias("near")).select(F.explode("near").alias("a"), F.col("fingerprint").alias("b"))


def reached(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join any two of the distinct ``prints`` within the distance by a path, fewer than there are prints."""
    left, found, froms, tos = prints, [], [], []
    while found or len(left):
        if not found:
            found, left = [left[:1]], left[1:]
        for one in found.pop():
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= max_distance
            if near.any():
                found.append(left[near])
                froms.append(np.full(len(found[-1]), one))
                tos.append(found[-1])
                left = left[~near]
    joined = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
    return np.minimum(joined(froms), joined(tos)), np.maximum(joined(froms), joined(tos))


def _searched_links(groups: DataFrame, max_distance: int) -> DataFrame:
    """Links that join all members within the distance in groups of at most ``SEARCHED_MEMBERS``."""

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def search(members: pd.Series) -> pd.Series:
        pairs = (reached(np.asarray(x, np.int64), max_distance) for x in members)
        return pd.Series([[{"a": a, "b": b} for a, b in zip(*map(np.ndarray.tolist, x), strict=True)] for x in pairs])

    members = groups.groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    return members.select(F.inline(search("members")))


def _ball(radius: int) -> str:
    """SQL array with every mask of at most ``radius`` set bits, as signed longs."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    lowest = -(1 << (BITS - 1))
    signed = map(_signed, masks)
    return f"array({', '.join(f'{m + 1}L - 1L' if m == lowest else f'{m}L' for m in signed)})"


def _ball_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that join any two of the distinct ``prints`` within the distance by a path."""
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows make many: they need as many tasks
    variants = prints.repartition(tasks, "fingerprint").select("fingerprint", F.explode(F.expr(_ball(max_distance // 2))).alias("mask")).select(
        "fingerprint", F.expr("fingerprint ^ mask").alias("variant")
    )
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return variants.select(before.alias("a"), F.col("fingerprint").alias("b")).where("a is not null")


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a`` < ``b``) that connect all fingerprints within ``max_distance`` bits of one another.

    ``prints`` has distinct fingerprints. Each link is within the distance;
    any two fingerprints within it are joined by a path of links.
    """
    if max_distance not in (2, 4):
        raise ValueError("max_distance must be 2 or 4: an even ball keeps all its members within the distance")
    groups = stored(agreeing(prints, max_distance), "agreeing")
    compared = _compared_links(groups.where(F.col("members") <= COMPARED_MEMBERS), max_distance)
    searched = _searched_links(groups.where(F.col("members").between(COMPARED_MEMBERS + 1, SEARCHED_MEMBERS)), max_distance)
    crowded = stored(groups.where(F.col("members") > SEARCHED_MEMBERS).select("fingerprint").distinct(), "crowded")
    return compared.union(searched).union(_ball_links(crowded, max_distance)).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` (the smallest id reachable over links) of every row.

    Null and wordless texts have fingerprint 0 and link like any other. Rows
    that repeat an id stay; a null id belongs to a group but never names it
    unless the group has no other. An empty table gives an empty result. Other
    columns are not read, whatever their names.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    first = stored(first, "first-ids")
    links = near_links(first.select("fingerprint"), max_distance)
    grouped = components(links)
    named = first.join(grouped, first.fingerprint == grouped.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_id"
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("id", "fingerprint", "component_id")
