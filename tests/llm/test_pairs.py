"""Near-duplicates, repeated lines, strings and passages against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shoplytics.llm import simhash, substrings
from shoplytics.llm.components import components
from shoplytics.llm.lines import _lines, distinct_lines, near_lines, without_repeated_lines
from shoplytics.llm.passages import shared_passages
from shoplytics.llm.simhash import BITS, COMPARED_MEMBERS, agreeing, near_duplicates, near_links
from shoplytics.llm.storage import stored
from shoplytics.llm.substrings import without_repeated_strings

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan yew Été Über 12 #".split()
SCHEMA = "doc_id long, text string, id string, fingerprint string"


def _texts(seed: int, count: int, longest: int) -> list[str | None]:
    """Made-up texts: random words, copies with small changes, and odd ones."""
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, longest))) for _ in range(count)]
    for text in texts[:: 3]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts += [text, " ".join(words)]
    return [*texts, None, "", " \t\n", "one", "a" * 700, texts[0] + "\n" + texts[1]]


def _table(spark, texts):
    return spark.createDataFrame([(k, x, "clash", None) for k, x in enumerate(texts)], SCHEMA)


def _print(text: str | None) -> int:
    words = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_the_components_of_close_fingerprints(spark):
    texts = _texts(1, 40, 60)
    prints = [_print(x) for x in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        smallest = [min(smallest[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(_table(spark, texts)).collect()}
    assert got == {k: (p, c) for k, (p, c) in enumerate(zip(prints, smallest, strict=True))}


def test_crowds_of_close_fingerprints_are_linked_with_few_rows_each(spark):
    draw = random.Random(5)
    flipped = lambda p, most: p ^ sum(1 << b for b in draw.sample(range(BITS - 1), draw.randint(0, most)))
    centres = [draw.getrandbits(BITS - 1) for _ in range(60)]
    prints = sorted({flipped(c, 4) for k, c in enumerate(centres) for _ in range(150 if k < 2 else 3)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long").cache()
    members = agreeing(table, 4).groupBy("fingerprint").agg(F.count("*").alias("n"), F.max("members").alias("most")).collect()
    assert max(r.most for r in members) > COMPARED_MEMBERS
    assert max(r.n for r in members) <= 35

    links = [(r.a, r.b) for r in near_links(table, 4).collect()]
    assert all(a < b and (a ^ b).bit_count() <= 4 for a, b in links)
    assert _smallest_reached(prints, links) == _smallest_reached(
        prints, [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    )


@pytest.mark.parametrize(("searched", "emits"), [(10_000, False), (20, True)])
def test_only_the_largest_crowds_emit_the_values_around_them(spark, monkeypatch, searched, emits):
    draw = random.Random(6)
    centre = draw.getrandbits(BITS) - (1 << (BITS - 1))
    flips = lambda: sum(1 << b for b in draw.sample(range(BITS - 1), draw.randint(0, 7)))
    prints = sorted({centre ^ flips() for _ in range(300)})
    emitting = []
    links_around = simhash._ball_links
    monkeypatch.setattr(simhash, "SEARCHED_MEMBERS", searched)
    monkeypatch.setattr(simhash, "_ball_links", lambda crowd, bits: emitting.append(crowd.count()) or links_around(crowd, bits))
    links = [(r.a, r.b) for r in near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4).collect()]
    assert [n > 0 for n in emitting] == [emits]

    apart = lambda a, b: ((a ^ b) % (1 << BITS)).bit_count()
    assert all(a < b and apart(a, b) <= 4 for a, b in links)
    assert _smallest_reached(prints, links) == _smallest_reached(
        prints, [(a, b) for a, b in itertools.combinations(prints, 2) if apart(a, b) <= 4]
    )


def _smallest_reached(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101)], "a long, b long")
    assert {r.component for r in components(links).collect()} == {0, 100}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_near_lines_are_all_pairs_within_the_distance(spark, edits):
    draw = random.Random(edits)
    base = ["".join(draw.choices("abé", k=draw.randint(4, 12))) for _ in range(40)]
    lines = sorted({x[:k] + c + x[k + d :] for x in base for k in (0, 2, 4) for c in ("", "b", "éa") for d in (0, 1)} - {""})
    lines = [x for x in lines if len(x) >= 3]
    rows = distinct_lines(_lines(spark.createDataFrame(list(enumerate(lines)), "id long, text string")))
    name = {r.key: r.line for r in rows.collect()}
    got = sorted(tuple(sorted((name[r.a], name[r.b]))) for r in near_lines(rows, edits).collect())
    assert got == sorted((a, b) for k, a in enumerate(lines) for b in lines[k + 1 :] if _edits(a, b) <= edits)


def test_first_line_stays_and_repeats_go(spark):
    line = "a line that is long enough to be told from others"
    texts = [f"{line}\nshort\nshort", f"own words that no other text has at all\n{line}", f"{line}!", None, ""]
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(_table(spark, texts)).collect()}
    assert got == {
        0: (f"{line}\nshort", 1),
        1: ("own words that no other text has at all", 1),
        2: ("", 1),
        3: (None, 0),
        4: ("", 0),
    }


def test_short_lines_go_only_as_exact_repeats_and_blank_lines_stay(spark):
    texts = ["All rights reserved.\n\n \nx", "\nAll rights reserved.\n\n \nAll rights reserved!\nx"]
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(_table(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("\n\n \nAll rights reserved!", 2)}


@pytest.mark.parametrize(("together", "at_once"), [(5_000, 4 << 20), (5_000, 1), (2, 1)])
def test_repeated_strings_match_a_count_of_all_windows(spark, monkeypatch, together, at_once):
    monkeypatch.setattr(substrings, "SORTED_TOGETHER", together)
    monkeypatch.setattr(substrings, "BYTES_AT_ONCE", at_once)
    texts = [x.encode() if x else b"" for x in _texts(3, 30, 60)]
    seen: dict[bytes, int] = {}
    for x in texts:
        for k in range(len(x) - 49):
            seen[x[k : k + 50]] = seen.get(x[k : k + 50], 0) + 1
    got = {r.id: r for r in without_repeated_strings(_table(spark, [x.decode() for x in texts]), length=50).collect()}
    for k, x in enumerate(texts):
        gone = {p for s in range(len(x) - 49) if seen[x[s : s + 50]] > 1 for p in range(s, s + 50)}
        kept = bytes(b for p, b in enumerate(x) if p not in gone)
        assert hashlib.sha256(bytes(got[k].kept)).digest() == hashlib.sha256(kept).digest()
        assert len(got[k].removed) == sum(p - 1 not in gone for p in gone)


def test_planted_passages_are_found_with_their_changes(spark):
    draw = random.Random(5)
    own = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    passage = own(70)
    changed = [*passage[:30], "new", *passage[31:]]
    texts = [own(80) + passage + own(20), own(5) + changed, own(200), passage[:30] + own(90), [], own(3)]
    found = shared_passages(_table(spark, [" ".join(x) for x in texts] + [None])).collect()
    assert [(r.id, r.other_id, r.start, r.end, r.other_start, r.other_end) for r in found] == [(1, 0, 5, 75, 80, 150)]
    assert found[0].agreement == pytest.approx(69 / 70)


def test_blocks_around_a_common_line_are_not_sorted_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SORTED_TOGETHER", 10)
    most = []
    monkeypatch.setattr(substrings, "stored", lambda df, purpose: most.append((purpose, kept := stored(df, purpose))) or kept)
    line = "the same line of forty-five bytes in each text"
    texts = [f"{hashlib.sha512(b'%d' % k).hexdigest()}{line}{hashlib.sha512(b'-%d' % k).hexdigest()}" for k in range(40)]
    assert not any(r.removed for r in without_repeated_strings(_table(spark, texts), length=60).collect())
    sorted_blocks = next(df for purpose, df in most if purpose == "sorted-blocks")
    assert all(r["count"] <= 10 for r in sorted_blocks.groupBy("piece").count().collect())


@pytest.mark.parametrize("agreement", [0.8, 0.85, 0.9, 0.96, 1.0])
def test_passages_are_found_however_their_changes_lie(spark, agreement):
    draw = random.Random(agreement)
    own = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    texts, wanted = [], set()
    for k in range(40):
        passage = own(draw.randint(50, 130))
        changes = int(len(passage) * (1 - agreement) + 1e-9)
        places = [5 * n + 2 for n in range(changes)] if k % 2 else draw.sample(range(1, len(passage) - 1), changes)
        changed = [own(1)[0] if n in places else x for n, x in enumerate(passage)]
        texts += [own(30) + passage + own(9), own(12) + changed + own(40)]
        wanted.add((2 * k + 1, 2 * k))
    found = shared_passages(_table(spark, [" ".join(x) for x in texts])).collect()
    assert {(r.id, r.other_id) for r in found} == wanted
    assert all(r.end - r.start >= 50 and r.agreement >= 0.8 - 1e-9 for r in found)


def test_most_passages_with_replaced_inserted_and_deleted_words_are_found(spark):
    draw = random.Random(8)
    own = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    texts, wanted = [], {}
    for k in range(250):
        passage, agreement = own(draw.randint(50, 130)), (0.8, 0.85, 0.9, 0.95, 1.0)[k % 5]
        changed = [[x] for x in passage]
        for n in draw.sample(range(1, len(passage) - 1), int(len(passage) * (1 - agreement) + 1e-9)):
            changed[n] = draw.choice(([], own(1), [passage[n], *own(1)]))
        texts += [own(30) + passage + own(9), own(12) + sum(changed, []) + own(40)]
        wanted[2 * k + 1, 2 * k] = agreement
    found = {(r.id, r.other_id) for r in shared_passages(_table(spark, [" ".join(x) for x in texts])).collect()}
    assert found <= set(wanted)
    for agreement in set(wanted.values()):
        assert sum(pair in found for pair, a in wanted.items() if a == agreement) >= 45


def test_earlier_short_quotes_do_not_hide_a_longer_passage(spark):
    own = lambda name, n: [f"{name}{k}" for k in range(n)]
    passage = own("p", 66)
    texts = [own("a", 60) + passage[:45], passage[21:] + own("b", 60), own("c", 9) + passage, passage + own("d", 9)]
    found = shared_passages(_table(spark, [" ".join(x) for x in texts])).collect()
    assert [(r.id, r.other_id, r.start, r.end, r.other_start, r.other_end) for r in found] == [(3, 2, 0, 66, 9, 75)]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).isEmpty()
    assert without_repeated_lines(empty).isEmpty()
    assert without_repeated_strings(empty).isEmpty()
    assert shared_passages(empty).isEmpty()
