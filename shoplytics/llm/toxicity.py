"""Toxic passages in texts, by a linear-chain conditional random field.

Documents carry a label, their words don't. So the words to learn from are found
first: those that mark toxic documents and, taken one after the other, each
explain toxic documents that the ones before left unexplained. Their
occurrences in toxic documents count as offending, all other words as harmless. On windows
around them a chain with two states learns a weight for each such word, a bias
and the pull between neighbours.

Forward and backward passes give each word's chance of offending. The expected
number of offending words makes a document's score, through a logistic curve
fitted to labelled documents. Words above one half are returned with offsets.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.sampling import sample_by_group
from shoplytics.llm.storage import broadcast_if_small, stored

WORD = re.compile(r"[^\W\d_]+")
CONTEXT = 10
CANDIDATES = 1000
STEPS = 300


@dataclass
class ToxicityModel:
    """Weight of each learned word, bias of the offending state, pull between offending neighbours, and the score's curve."""

    weights: dict[str, float]
    bias: float
    pull: float
    slope: float = 1.0
    offset: float = 0.0


def marginals(lengths: np.ndarray, emission: np.ndarray, pull: float) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each word offends, and that it and the one before it do, for sequences laid end to end.

    ``emission`` has the log-odds of the offending state for each word. All
    sequences move on together, longest first, so each step costs one operation
    for all that are still running.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    odds, both = np.exp(np.clip(emission, -30, 30)), np.exp(min(pull, 30))
    forward, backward, pairs = np.empty(len(odds)), np.ones(len(odds)), np.zeros(len(odds))
    for t, n in enumerate(running.tolist()):
        at = starts[:n] + t
        before = forward[at - 1] if t else None
        forward[at] = odds[at] * ((before * both + 1) / (before + 1) if t else 1)
    for t in range(len(running) - 2, -1, -1):
        at = starts[: running[t + 1]] + t
        after = odds[at + 1] * backward[at + 1]
        backward[at] = (both * after + 1) / (after + 1)
        joint = forward[at] * both * after
        pairs[at + 1] = joint / (joint + forward[at] + after + 1)
    product = forward * backward
    return product / (1 + product), pairs


def _fit_chain(windows: list[tuple[list[int], list[int]]], words: int) -> tuple[np.ndarray, float, float]:
    """Weights (0 for other words), bias and pull by gradient ascent on the likelihood of labelled windows."""
    lengths = np.array([len(ids) for ids, _ in windows])
    ids, truth = (np.concatenate([np.array(w[k]) for w in windows]) for k in (0, 1))
    first = np.zeros(len(ids), bool)
    first[np.cumsum(lengths) - lengths] = True
    joined = np.where(first, 0, truth * np.roll(truth, 1))
    weights, bias, pull = np.zeros(words + 1), -3.0, 0.0
    seen = np.bincount(ids, minlength=words + 1) + 1.0
    for _ in range(STEPS):
        chance, pairs = marginals(lengths, weights[ids] + bias, pull)
        slope = np.bincount(ids, truth - chance, words + 1) / seen - 0.002 * weights
        weights[1:] += 4 * slope[1:]
        bias += 4 * slope[0]
        pull += 0.5 * ((joined - pairs).sum() / max(1, truth.sum()) - 0.02 * pull)
    return weights, bias, pull


def _read(texts: pd.Series, model: ToxicityModel) -> tuple[np.ndarray, list[np.ndarray]]:
    """Expected number of offending words of each text, and the places of its offending words."""
    learned = {w: k + 1 for k, w in enumerate(model.weights)}
    weights = np.array([0.0, *model.weights.values()])
    ids = [[learned.get(w, 0) for w in WORD.findall(x.lower())] if x else [] for x in texts]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for x in ids for i in x), np.int64, int(lengths.sum()))
    chance, _ = marginals(lengths, weights[flat] + model.bias, model.pull)
    ends = np.cumsum(lengths)
    total = np.concatenate([[0.0], np.cumsum(chance * (flat > 0))])
    hits = np.flatnonzero(chance > 0.5)
    cuts = np.searchsorted(hits, np.stack([ends - lengths, ends]))
    return total[ends] - total[ends - lengths], [hits[a:b] - s for a, b, s in zip(*cuts, ends - lengths, strict=True)]


def _evidence(expected: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(expected, 0) + 0.01)


def train(docs: DataFrame, labels: DataFrame, max_training: int = 4000) -> ToxicityModel:
    """Fit on at most ``max_training`` toxic and as many other documents.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and the boolean
    ``toxic``; null labels and texts don't count. Without toxic examples the
    model knows no words and gives every text the same low score.
    """
    chosen = stored(sample_by_group(labels.where("toxic is not null").select("id", "toxic"), "toxic", max_training), "toxicity-ids")

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([WORD.findall(x.lower()) for x in texts])

    sample = docs.where("text is not null").join(broadcast_if_small(chosen, 2 * max_training), "id")
    sample = stored(sample.select("id", "toxic", "text", words("text").alias("words")), "toxicity-sample")
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = size.get(True, 0), size.get(False, 0)
    if not toxic:
        return ToxicityModel({}, -10.0, 0.0)
    each = sample.select("id", "toxic", F.explode(F.array_distinct("words")).alias("word"))
    counts = each.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    lift = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / (other + 1))
    telling = counts.where((F.col("bad") >= max(3, toxic // 200)) & (lift >= 5)).orderBy(F.desc(F.col("bad") - F.col("good")), "word")
    telling = stored(telling.limit(CANDIDATES), "telling-words")
    holders = each.join(F.broadcast(telling), "word").select("word", "id", "toxic").collect()
    names = _explaining(holders, max(2, toxic // 400))
    places = sample.select("id", "toxic", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    found = places.where(F.col("word").isin(names)).collect() if names else []
    return _fit(found, sample, names)


def _explaining(holders: list, least: int) -> list[str]:
    """Words in the order in which each explains the most toxic documents that are left, less the others that hold it."""
    bad: dict[str, set] = defaultdict(set)
    good: dict[str, int] = defaultdict(int)
    for r in holders:
        if r.toxic:
            bad[r.word].add(r.id)
        else:
            good[r.word] += 1
    names: list[str] = []
    while bad:
        gain, word = max((len(ids) - 2 * good[w], w) for w, ids in bad.items())
        if gain < least:
            break
        names.append(word)
        explained = bad.pop(word)
        bad = {w: left for w, ids in bad.items() if (left := ids - explained)}
    return names


def _fit(found: list, sample: DataFrame, names: list[str]) -> ToxicityModel:
    number = {w: k + 1 for k, w in enumerate(names)}
    by_doc: dict = defaultdict(dict)
    for r in found:
        by_doc[r.id, r.toxic, r.length][r.place] = number[r.word]
    windows = [([0] * (2 * CONTEXT), [0] * (2 * CONTEXT))]
    for (_, bad, length), at in sorted(by_doc.items(), key=str):
        for place in at:
            around = range(max(0, place - CONTEXT), min(length, place + CONTEXT + 1))
            windows.append(([at.get(p, 0) for p in around], [int(bad and p in at) for p in around]))
    weights, bias, pull = _fit_chain(windows, len(names))
    model = ToxicityModel({w: float(weights[k + 1]) for k, w in enumerate(names)}, float(bias), float(pull))

    @F.pandas_udf("double")
    def expected(texts: pd.Series) -> pd.Series:
        return pd.Series(_read(texts, model)[0])

    rows = sample.select("toxic", expected("text").alias("expected")).toPandas()
    x, y = _evidence(rows.expected.to_numpy()), rows.toxic.to_numpy(float)
    points = np.stack([x, np.ones(len(x))], axis=1)
    curve = np.zeros(2)
    for _ in range(50):  # Newton's method for a logistic curve with a little shrinkage
        p = 1 / (1 + np.exp(-points @ curve))
        bend = points.T @ (points * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        curve += np.linalg.solve(bend, points.T @ (y - p) - 0.1 * curve)
    model.slope, model.offset = map(float, curve)
    return model


def word_spans(text: str) -> list[tuple[int, int]]:
    """Start and end in ``text`` of the words of its lower-case form, in which some letters take two characters."""
    origin = [k for k, letter in enumerate(text) for _ in letter.lower()]
    return [(origin[m.start()], origin[m.end() - 1] + 1) for m in WORD.finditer(text.lower())]


def scored(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``toxicity``: ``score`` (0 to 1) and ``spans`` (offsets of offending words).

    Null and empty texts have no words and get the score of a text without any
    offending one. A column named ``toxicity`` is replaced, others pass.
    """

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            expected, places = _read(texts, model)
            spans = []
            for text, at in zip(texts, places, strict=True):
                words = word_spans(text) if len(at) else []
                spans.append([{"start": words[k][0], "end": words[k][1]} for k in at])
            yield pd.DataFrame({"score": 1 / (1 + np.exp(-model.slope * _evidence(expected) - model.offset)), "spans": spans})

    return docs.withColumn("toxicity", score(F.col(text_col)))
