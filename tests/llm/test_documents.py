"""Operators that judge each document: exact counts by brute force, models by held-out accuracy."""

from __future__ import annotations

import random
import re
from math import comb

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from shoplytics.llm import jobs, language
from shoplytics.llm.decontamination import contamination
from shoplytics.llm.mixing import document_sizes, mix, mixing_plan, repeated
from shoplytics.llm.quality import binomial_tail, quality_verdicts
from shoplytics.llm.tokens import PRE_TOKEN, TokenTree, edited_counts
from shoplytics.llm.toxicity import word_spans

BYTES = {bytes([k]): k for k in range(256)} | {b"he": 256, b" t": 257, b" the": 258, b"the": 259}


def test_targets_follow_weights_up_to_the_limit(spark):
    rows = [(k, "abc"[k % 3] if k % 7 else None, "w " * (k % 50 + (500 if k == 9 else 0)), "clash") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    weights = spark.createDataFrame([("a", 30.0), ("b", 1.0), ("c", 2.0), (None, 1.0)], "source string, weight double")
    plan = mixing_plan(document_sizes(docs), weights, share=1.5, max_rate=2.0)
    got = {r.source: r for r in plan.collect()}
    total = sum(r.source_size for r in got.values())
    assert sum(r.target for r in got.values()) == pytest.approx(1.5 * total)
    assert got["a"].target == 2 * got["a"].source_size
    free = [r for s, r in got.items() if r.target < 2 * r.source_size]
    assert len({round(r.target / {"b": 1, "c": 2, None: 1}[r.source], 6) for r in free}) == 1
    mixed = mix(docs, plan)
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    assert sorted(mixed.collect()) == sorted(mix(docs, plan).collect())
    assert repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_binomial_tail_is_exact(spark):
    for n, k, p in [(10, 0, 0.3), (40, 3, 0.2), (400, 5, 0.05)]:
        want = sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
        assert spark.range(1).select(F.expr(binomial_tail(f"{n}L", f"{k}L", p))).first()[0] == pytest.approx(want)


def test_quality_counts_match_brute_force(spark):
    draw = random.Random(2)
    texts = ["\n".join(" ".join(draw.choices(["a", "b#", "C", "ü|"], k=draw.randint(0, 9))) for _ in range(draw.randint(0, 12))) for _ in range(80)]
    docs = spark.createDataFrame([(k, x, None) for k, x in enumerate([*texts, None, ""])], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    for r in quality_verdicts(docs, labels).collect():
        text = ([*texts, None, ""])[r.id] or ""
        words = text.split()
        places: dict = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k : k + 8]), []).append(k)
        covered = {p for at in places.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines))
        )
        assert r.kept == (not r.base_failed) == (len(words) >= 20 and 100 * len(covered) <= 30 * len(words))


def test_contamination_maps_passages_to_the_original_text(spark):
    items = [("q1", "One two three four"), ("q2", "three  FOUR, five"), (None, None), ("q3", "..."), ("q4", "ü1")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = ["zero One; two THREE four five six", "one two", "Ü1 ü1", None, ""]
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, found int")
    got = {r.doc_id: r.found for r in contamination(docs, benchmark, window=3).collect()}
    assert (got[0].n_words, got[0].n_hit, got[0].item_ids) == (7, 5, ["q1", "q2"])
    assert [texts[0][s.start : s.end] for s in got[0].spans] == ["One; two THREE four five"]
    assert (got[1].n_hit, got[2].n_hit, got[2].item_ids) == (0, 1, ["q4"])
    assert (got[3].n_words, got[4].n_words) == (0, 0)


def test_edited_counts_equal_a_fresh_count(spark):
    encoding = tiktoken.Encoding("small", pat_str=PRE_TOKEN, mergeable_ranks=BYTES, special_tokens={})
    draw = random.Random(4)
    for size in (0, 1, 3, 400):
        text = " ".join(draw.choices(["the", "tree's", "12", "--", "\n", "été"], k=size))
        tree = TokenTree(text, encoding)
        for _ in range(30):
            a, b = draw.randint(0, len(text) + 2), draw.choice([0, 1, 9, 500])
            new = draw.choice(["", " ", "x", "\n ", " the the " * 40])
            tree.replace(a, a + b, new)
            text = text[:a] + new + text[a + b :]
            assert (tree.text, tree.total) == (text, len(encoding.encode_ordinary(text)))
    edits = "edits array<struct<start: int, end: int, text: string>>"
    docs = spark.createDataFrame([("the tree", [(0, 3, "a")]), (None, None), ("", [(5, 9, "the"), (None, 1, "")])], f"text string, {edits}")
    assert [r.counted.text for r in edited_counts(docs, BYTES).collect()] == ["a tree", "", "the"]


def test_language_is_right_on_held_out_documents(spark, tables_dir):
    truth = spark.read.parquet(f"{tables_dir}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    got = jobs.language_predictions(spark, tables_dir).where("held_out").join(truth, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_learns_from_rows_without_an_id(spark):
    texts = {"en": "the house and the garden", "de": "das Haus und der Garten"}
    rows = [(k, f"{text} {n}", lang) for lang, text in texts.items() for n, k in enumerate((None, 1, None, 2))]
    model = language.train(spark.createDataFrame(rows, "id long, text string, lang string"))
    found = language.predicted(spark.createDataFrame([(x,) for x in texts.values()], "text string"), model)
    assert [r.language.lang for r in found.collect()] == list(texts)


def test_offending_words_are_placed_in_the_original_text():
    text = "İİ x Scum, é"
    assert [text[a:b] for a, b in word_spans(text)][-3:] == ["x", "Scum", "é"]


def test_toxicity_separates_held_out_documents(spark, tables_dir):
    truth = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    got = jobs.toxicity_scores(spark, tables_dir).where("held_out").join(truth, "doc_id").select("toxic", "predicted").collect()
    caught = [r.predicted for r in got if r.toxic]
    assert sum(caught) >= 0.5 * len(caught)
    assert sum(r.predicted for r in got if not r.toxic) <= 0.05 * len(got)


def test_pipeline_keeps_the_columns_and_one_of_each_group(spark, odd_tables_dir):
    docs = spark.read.parquet(f"{odd_tables_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, odd_tables_dir)
    assert mixed.columns == [*docs.columns, "copy"]
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
    assert all(re.fullmatch(r"[a-z -]+", name) for name, _ in corpus_pipeline.STAGES)
