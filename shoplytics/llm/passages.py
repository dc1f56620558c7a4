"""Passages that documents share, word for word or with changed words.

Three words, any word and three more are a seed: it outlives a changed word in
its middle, and seldom meets another one by chance. Seeds travel once, packed by
buckets of their hashes, and only those that join a document to the first one
that has them become rows. Seeds of two documents that follow in
the same order form a chain; a chain pays for the words that it skips, and a
Fenwick tree over places in the second document finds the best one to continue.

An earlier, shorter quote can take the seeds of a longer passage. Places that no
passage covers are therefore looked up again, by two seeds that lie nearly the
length of a passage apart, which a shorter quote doesn't hold. Along each chain
the words themselves are aligned, and the stretches that agree best are the
passages. Each step grows with the text, however many documents share a seed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored

#: Words of a seed, counted from its first one, and the length of text that they span.
SEED_WORDS = np.array([0, 1, 2, 4, 5, 6])
SPAN = 7
#: A chain needs this many seeds, spread over half the words of a passage.
CHAIN_SEEDS = 2
SKIP_COST = 0.02
MARGIN = 100
ANCHORS_APART = 16
TEXTS_AT_ONCE = 2_000
CUTS_AT_ONCE = 200
#: Text whose seeds one task compares at a time; there are at least ``MIN_BUCKET_BITS`` bits' worth of buckets.
BUCKET_BYTES = 64 << 20
MIN_BUCKET_BITS = 6
PACKED = ("counts", "places", "seeds", "high", "others", "other")


def seeds(text: bytes | None, bits: int) -> np.ndarray:
    """Hashes of ``bits`` bits of the seeds that start at a text's words, in order."""
    words = (text or b"").lower().split()
    if len(words) < SPAN:
        return np.zeros(0, np.int64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = np.zeros(len(words) - SPAN + 1, np.uint64)
    for k in SEED_WORDS:
        found = found * np.uint64(0x9E3779B97F4A7C15) + one[k : k + len(found)]
    return (found >> np.uint64(64 - bits)).view(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, all first bytes before all second ones, so that high zeros compress away."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def first_holders(seed: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For seeds in order of owner and place: those of each seed's first owner, the others, and where each of these first stood."""
    order = np.argsort(seed, kind="stable")
    new = np.concatenate([[True], np.diff(seed[order]) != 0])[: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    own = owner[order] == owner[first]
    return order[own], order[~own], first[~own]


def pack_seeds(ids: np.ndarray, texts: list[bytes | None], bucket_bits: int, lot: int) -> pd.DataFrame:
    """Seeds of some texts in order of their ids, one row for each bucket.

    Only the first of these documents that has a seed takes it to the bucket of
    its hash, so a seed that most documents share stays small there. The others
    are joined to that document here; a bucket below 0 that ``lot`` picks carries these links.
    """
    hashes = [seeds(x, 32 + bucket_bits) for x in texts]
    seed = np.concatenate(hashes)
    row = np.repeat(np.arange(len(texts)), [len(x) for x in hashes])
    place = np.concatenate([np.arange(len(x)) for x in hashes])
    asked, linked, first = first_holders(seed, np.unique(ids, return_inverse=True)[1][row])
    out = []

    def add(bucket: int, some: np.ndarray, rows: np.ndarray, counts: np.ndarray, high: np.ndarray, others: np.ndarray, other: np.ndarray) -> None:
        out.append((bucket, ids[rows], *map(_packed, (counts, place[some], seed[some] & 0xFFFFFFFF, high, others, other))))

    none = np.zeros(0, np.int64)
    if len(linked):
        order = np.argsort(linked)
        linked, first = linked[order], first[order]
        counts = np.bincount(row[linked], minlength=len(ids))
        add(-1 - lot % (1 << bucket_bits), linked, np.arange(len(ids)), counts, seed[linked] >> 32, row[first], place[first])
    cuts = np.searchsorted(seed[asked] >> 32, np.arange((1 << bucket_bits) + 1))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        some = np.sort(asked[cuts[b] : cuts[b + 1]])
        add(b, some, *np.unique(row[some], return_counts=True), none, none, none)
    return pd.DataFrame(out, columns=["bucket", "ids", *PACKED])


def linked_seeds(bucket: pd.DataFrame) -> pd.DataFrame:
    """The seeds of one bucket that an earlier document has too, with its id and the place there."""
    ids = np.concatenate([np.repeat(np.asarray(i), _unpacked(c)) for i, c in zip(bucket.ids, bucket.counts, strict=True)])
    place, seed, high, other = (np.concatenate([_unpacked(x) for x in bucket[c]]) for c in ("places", "seeds", "high", "other"))
    number = int(bucket.bucket.iloc[0])
    if number < 0:
        other_ids = np.concatenate([np.asarray(i)[_unpacked(o)] for i, o in zip(bucket.ids, bucket.others, strict=True)])
        return pd.DataFrame({"id": ids, "place": place, "seed": (high << 32) | seed, "other_id": other_ids, "other": other})
    rank = np.unique(ids, return_inverse=True)[1]
    order = np.lexsort((place, rank))
    _, linked, first = first_holders(seed[order], rank[order])
    linked, first = order[linked], order[first]
    return pd.DataFrame({"id": ids[linked], "place": place[linked], "seed": (number << 32) | seed[linked], "other_id": ids[first], "other": place[first]})


def anchors(pairs: np.ndarray) -> list[tuple[int, int]]:
    """The ends of each row of seeds that follow one another in both texts, and some between them."""
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 0] - pairs[:, 1]))]
    new = np.concatenate([[True], (np.diff(pairs, axis=0) != 1).any(axis=1)])
    last = np.concatenate([new[1:], [True]])
    return list(map(tuple, pairs[new | last | (pairs[:, 0] % ANCHORS_APART == 0)].tolist()))


def chains(pairs: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Best chains of seeds (place in the first text, place in the second), each seed in one chain at most.

    A chain is cut where two seeds lie further apart than ``MARGIN``.
    """
    pairs = sorted(set(pairs))
    ranks = sorted({b for _, b in pairs})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    scores, previous = [], []
    waiting: list[tuple[int, tuple[float, int]]] = []
    for k, (a, b) in enumerate(pairs):
        if waiting and pairs[waiting[0][1][1]][0] < a:  # seeds at the same place can't follow one another
            for rank, entry in waiting:
                while rank <= len(ranks):
                    tree[rank] = max(tree[rank], entry)
                    rank += rank & -rank
            waiting = []
        rank, best = bisect_left(ranks, b), (float("-inf"), -1)
        own = rank + 1
        while rank:
            best = max(best, tree[rank])
            rank -= rank & -rank
        gain = best[0] - SKIP_COST * (a + b)
        scores.append(1 + max(gain, 0.0))
        previous.append(best[1] if gain > 0 else -1)
        waiting.append((own, (scores[k] + SKIP_COST * (a + b), k)))
    used: set[int] = set()
    found = []
    for end in sorted(range(len(pairs)), key=lambda k: -scores[k]):
        chain, k = [], end
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(pairs[k])
            k = previous[k]
        if chain:
            chain.reverse()
            cuts = [k for k in range(1, len(chain)) if max(chain[k][0] - chain[k - 1][0], chain[k][1] - chain[k - 1][1]) > MARGIN]
            found += [chain[a:b] for a, b in zip([0, *cuts], [*cuts, len(chain)], strict=True)]
    return found


def _common(a: list, b: list) -> list[tuple[int, int]]:
    """Places of a longest common subsequence of two short lists."""
    both = set(a) & set(b)
    xs, ys = ([k for k, x in enumerate(of) if x in both] for of in (a, b))
    rows = [[0] * (len(ys) + 1)]
    for i in xs:
        row = [0]
        for n, j in enumerate(ys):
            row.append(rows[-1][n] + 1 if a[i] == b[j] else max(row[n], rows[-1][n + 1]))
        rows.append(row)
    found, m, n = [], len(xs), len(ys)
    while m and n:
        if a[xs[m - 1]] == b[ys[n - 1]]:
            m, n = m - 1, n - 1
            found.append((xs[m], ys[n]))
        elif rows[m - 1][n] >= rows[m][n - 1]:
            m -= 1
        else:
            n -= 1
    return found[::-1]


def matches(a: list, b: list, chain: list[tuple[int, int]]) -> np.ndarray:
    """Places of the words that agree in order along ``chain``, and up to ``MARGIN`` words before and after it."""
    i, j = (max(0, x - MARGIN) for x in chain[0])
    found = []
    for x, y in [*chain, (None, None)]:
        if x is None:
            x, y = min(len(a), i + MARGIN), min(len(b), j + MARGIN)
        if x < i or y < j:
            continue
        back = 0
        while x - back > i and y - back > j and a[x - back - 1] == b[y - back - 1]:
            back += 1
        found += [(i + m, j + n) for m, n in _common(a[i : x - back], b[j : y - back])]
        found += [(x - k, y - k) for k in range(back, 0, -1)]
        i, j = x, y
        while i < len(a) and j < len(b) and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
    return np.array(found, np.int64).reshape(-1, 2)


def agreeing(found: np.ndarray, min_words: int, min_agreement: float) -> list[tuple[int, int, int, int, float]]:
    """Start and end in each text, and agreement, of the passages in a list of matching places.

    Passages begin and end with words that agree. Of all stretches of enough
    words, the one with most agreeing words beyond the share asked for is taken
    first, then those on both sides of it.
    """
    result, waiting = [], [found]
    while waiting:
        part = waiting.pop()
        if len(part) < min_words * min_agreement - 1e-9:
            continue
        steps = np.concatenate([[0], np.cumsum(np.diff(part, axis=0).max(axis=1))])
        for along in (steps, part[:, 0], part[:, 1]):
            gain = np.arange(len(part)) - min_agreement * along
            least = np.minimum.accumulate(gain)
            upto = np.searchsorted(part[:, 0], part[:, 0] - min_words + 1, "right") - 1
            if upto[-1] < 0:
                break
            end = int(np.where(upto >= 0, gain - least[upto], -np.inf).argmax())
            start = int(gain[: upto[end] + 1].argmin())
            (a, b), (c, d) = part[start].tolist(), (part[end] + 1).tolist()
            agreement = (end - start + 1) / max(c - a, d - b)
            if agreement >= min_agreement - 1e-9:
                result.append((a, c, b, d, agreement))
                waiting += [part[:start], part[end + 1 :]]
                break
    return sorted(result)


def likely_chains(pairs: np.ndarray, min_words: int) -> list[list[tuple[int, int]]]:
    """Chains of common seeds that spread far enough to belong to a passage."""
    return [c for c in chains(anchors(pairs)) if min(c[-1][0] - c[0][0], c[-1][1] - c[0][1]) >= min_words // 2]


def compare_with_first(
    place: np.ndarray, seed: np.ndarray, other_id: np.ndarray, other: np.ndarray, min_words: int, min_agreement: float
) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
    """Chains of one document with the first holders of its seeds, and pairs of seeds from places that these leave open.

    Places ascend. A pair of seeds has a key and the places of both.
    """
    found, open_ = [], np.ones(len(place), bool)
    _, group, sizes = np.unique(other_id, return_inverse=True, return_counts=True)
    order, ends = np.argsort(group, kind="stable"), np.cumsum(sizes)
    for g in np.flatnonzero(sizes >= CHAIN_SEEDS).tolist():
        some = order[ends[g] - sizes[g] : ends[g]]
        a, b = place[some], other[some]
        for chain in likely_chains(np.column_stack([a, b]), min_words):
            (x, y), (to_x, to_y) = chain[0], chain[-1]
            inside = a[(a >= x) & (a <= to_x) & (b >= y) & (b <= to_y)]
            if len(inside) < CHAIN_SEEDS:
                continue
            found.append({"other_id": other_id[some[0]], "chain": [{"place": p, "other": q} for p, q in chain]})
            same = len(np.unique(inside[:, None] + SEED_WORDS))
            if min(to_x - x, to_y - y) + SPAN >= min_words and same >= min_agreement * (max(to_x - x, to_y - y) + SPAN):
                open_[(place >= x) & (place <= to_x)] = False
    place, seed = place[open_], seed[open_]
    starts, stops = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for apart in range(min_words * 3 // 5, min_words - SPAN + 1):
        at = np.searchsorted(place, place + apart)
        met = np.flatnonzero(place[np.minimum(at, len(place) - 1)] == place + apart) if len(place) else at
        starts.append(met)
        stops.append(at[met])
    start, stop = np.concatenate(starts), np.concatenate(stops)
    return found, seed[start] * np.int64(0x1E3779B97F4A7C15) + seed[stop], place[start], place[stop]


def shared_passages(
    docs: DataFrame, min_words: int = 50, min_agreement: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages that a document shares with earlier ones, the order being that of their ids.

    Columns: ``id``, ``other_id`` (smaller), ``start``, ``end``, ``other_start``,
    ``other_end`` (word numbers from 0, ends excluded) and ``agreement``, the
    share of words that agree in order. Passages have at least ``min_words``
    words. A passage that stands in many documents is reported with one earlier
    document at least, not with each; which one can depend on how the table is
    split into files. One with many changes can be missed if too few seeds stay
    whole, or if earlier documents hold nearly all of it in shorter parts. Null, empty and shorter texts share nothing; rows with a null
    id are left out, as a pair needs two names; rows that repeat an id count as
    one document. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(MIN_BUCKET_BITS, (size // BUCKET_BYTES).bit_length())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows.iloc[k : k + TEXTS_AT_ONCE].sort_values("id")
                ids = some.id.to_numpy()
                yield pack_seeds(ids, list(some.text), bits, xxhash.xxh32_intdigest(str(ids[0])))

    packed = texts.mapInPandas(pack, f"bucket int, ids array<{id_type}>, " + ", ".join(f"{c} binary" for c in PACKED))
    links = packed.groupBy("bucket").applyInPandas(linked_seeds, f"id {id_type}, place int, seed long, other_id {id_type}, other int")
    listed = links.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "seed", "other_id", "other"))).alias("x"))

    @F.pandas_udf(
        f"found array<struct<other_id: {id_type}, chain: array<struct<place: int, other: int>>>>, key array<long>, start array<int>, stop array<int>"
    )
    def compare(place: pd.Series, seed: pd.Series, other_id: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for p, s, i, o in zip(place, seed, other_id, other, strict=True):
            rows.append(compare_with_first(p.astype(np.int64), s, i, o.astype(np.int64), min_words, min_agreement))
        return pd.DataFrame(rows, columns=["found", "key", "start", "stop"])

    compared = stored(listed.select("id", compare("x.place", "x.seed", "x.other_id", "x.other").alias("x")).select("id", "x.*"), "compared-seeds")
    direct = compared.select("id", F.explode("found").alias("x")).select("id", "x.*")

    keys = compared.select("id", F.explode(F.arrays_zip("key", "start", "stop")).alias("x")).select("id", "x.*")
    holder = keys.groupBy("key").agg(F.min(F.struct("id", "start", "stop")).alias("first"), F.max("id").alias("last"))
    met = keys.join(holder.where("first.id < last").hint("rebalance"), "key").where("id <> first.id")
    points = F.explode(F.array(F.struct(F.col("start").alias("place"), F.col("first.start").alias("other")), F.struct(F.col("stop").alias("place"), F.col("first.stop").alias("other"))))
    pairs = met.select("id", F.col("first.id").alias("other_id"), points.alias("x")).groupBy("id", "other_id").agg(F.collect_set("x").alias("x"))

    @F.pandas_udf("array<array<struct<place: int, other: int>>>")
    def find_chains(place: pd.Series, other: pd.Series) -> pd.Series:
        both = (likely_chains(np.column_stack([a, b]).astype(np.int64), min_words) for a, b in zip(place, other, strict=True))
        return pd.Series([[[{"place": a, "other": b} for a, b in c] for c in found] for found in both])

    hidden = pairs.select("id", "other_id", F.explode(find_chains("x.place", "x.other")).alias("chain"))
    return _passages(texts, direct.union(hidden), min_words, min_agreement)


def _passages(texts: DataFrame, chained: DataFrame, min_words: int, min_agreement: float) -> DataFrame:
    """Passages along chains of seeds: ``id``, ``other_id`` and the ``chain``'s places in both."""
    chained = stored(chained.withColumn("name", F.monotonically_increasing_id()), "chains")
    edge = lambda k, field: F.element_at("chain", k)[field]
    sides = [
        chained.select(F.col(of).alias("of"), F.struct("name", F.lit(field).alias("side"), (edge(1, field) - MARGIN).alias("start"), (edge(-1, field) + SPAN + MARGIN).alias("end")).alias("cut"))
        for of, field in (("id", "place"), ("other_id", "other"))
    ]
    # The first of many copies has a cut for each of them: its cuts are dealt out in lots of bounded size.
    lots = sides[0].union(sides[1]).withColumn("lot", F.expr(f"monotonically_increasing_id() div {CUTS_AT_ONCE}"))
    cuts = lots.groupBy("of", "lot").agg(F.collect_list("cut").alias("cuts"))

    @F.pandas_udf("array<string>")
    def cut_out(column: pd.Series, wanted: pd.Series) -> pd.Series:
        out = []
        for text, cuts in zip(column, wanted, strict=True):
            words = (text or b"").lower().split()
            out.append([b" ".join(words[max(0, c["start"]) : c["end"]]).decode("utf-8", "replace") for c in cuts])
        return pd.Series(out)

    pieces = texts.join(cuts, texts.id == cuts.of).select(F.explode(F.arrays_zip("cuts", cut_out("text", "cuts").alias("words"))).alias("piece"))
    piece = pieces.select("piece.cuts.name", "piece.cuts.side", F.struct(F.greatest(F.lit(0), "piece.cuts.start").alias("start"), "piece.words").alias("text"))
    both = piece.groupBy("name").agg(*[F.first(F.when(F.col("side") == s, F.col("text")), ignorenulls=True).alias(s) for s in ("place", "other")])

    @F.pandas_udf("array<struct<start: int, end: int, other_start: int, other_end: int, agreement: double>>")
    def aligned(batches: Iterator[tuple[pd.DataFrame, pd.DataFrame, pd.Series]]) -> Iterator[pd.Series]:
        fields = ("start", "end", "other_start", "other_end", "agreement")
        for mine, others, chain in batches:
            rows = []
            for a, wa, b, wb, c in zip(mine["start"], mine["words"], others["start"], others["words"], chain, strict=True):
                same = matches(wa.split(" "), wb.split(" "), [(x["place"] - a, x["other"] - b) for x in c])
                spans = agreeing(same + [a, b], min_words, min_agreement)
                rows.append([dict(zip(fields, x, strict=True)) for x in spans])
            yield pd.Series(rows)

    ready = both.join(chained, "name")
    return ready.select("id", "other_id", F.explode(aligned("place", "other", "chain")).alias("passage")).select("id", "other_id", "passage.*").distinct()
