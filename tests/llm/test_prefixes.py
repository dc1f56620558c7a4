"""The tree of conversation prefixes against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from shoplytics.llm import jobs, prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for k in range(len(p) + 1):
            saved[p[:k]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
            leaves[p[:k]] += not children[p]
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, m in members.items()
    }


def report(spark, conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    # Made-up turns; the numbers have gaps, and `depth` clashes with a column of the result.
    rows = [(c, 3 * k, role, text, 5) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return [tuple(r) for r in jobs.shared_prefix_report(spark.createDataFrame(rows, SCHEMA), ids).collect()]


def test_tree_equals_brute_force(spark):
    rng = random.Random(5)
    conversations = {c: [("user" if k % 2 else "bot", rng.choice(["a", "b", "é"]) * rng.randint(0, 2)) for k in range(rng.randint(0, 11))] for c in range(-20, 150)}
    conversations |= {c: conversations[3] for c in range(2000, 4500, 9)}  # copies, over several thousands of ids
    found = report(spark, conversations)
    assert len(found) == len(set(found))
    assert set(found) == brute_force(conversations)


def test_long_conversations_and_texts(spark):
    long = [("user", str(k)) for k in range(700)]
    conversations = {1: long, 2: long[:650] + [("bot", "other")], 3: [("user", "x" * 300_000)], 4: [("user", "x" * 300_000), ("bot", "")]}
    assert set(report(spark, conversations)) == brute_force(conversations)


def test_nulls_repeats_and_empty_tables(spark):
    # Made-up turns: one without number, one without role and text, one given twice, one without conversation.
    rows = [(7, 1, "user", "b", 0), (7, None, "user", "a", 0), (8, 0, "user", "a", 0), (8, 1, None, None, 0), (8, 1, None, None, 0), (None, 0, "user", "a", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    tree = prefixes.prefix_tree(prefixes.conversation_blocks(turns)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_children, r.saved_bytes) for r in tree) == [(7, 0, 2, 1, 1), (7, 1, 2, 2, 1), (7, 2, 1, 0, 0), (8, 2, 1, 1, 0), (8, 3, 1, 0, 0)]
    assert prefixes.prefix_tree(prefixes.conversation_blocks(turns.limit(0))).count() == 0
