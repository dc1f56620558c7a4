"""Language of texts by a string kernel.

A text is the set of its character n-grams of one to three characters (the
blended spectrum, by presence). The kernel of two texts is the number of
n-grams that they share over the geometric mean of how many each has. A bounded
sample of labelled texts trains one ridge regression for each language against
the rest, in the space that the kernel spans over a few landmark texts
(Nyström). Texts are scored in batches: presence times landmarks times weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.sampling import sample_by_group

LONGEST = 3
SLOTS = 1 << 14
CHARS_AT_ONCE = 1 << 20
BATCH = 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Presence of n-grams in the landmarks, their sizes, and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray


def present(text: str) -> np.ndarray:
    """Which of ``SLOTS`` slots the text's n-grams take."""
    taken = np.zeros(SLOTS, bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[start : start + CHARS_AT_ONCE + LONGEST - 1]
        gram = np.zeros(len(part), np.uint32)
        for n in range(min(LONGEST, len(part))):
            gram = gram[: len(part) - n] * np.uint32(0x9E3779B1) + part[n:] + np.uint32(1)
            taken[(gram * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 14)] = True
    return taken


def _kernel(texts: np.ndarray, landmarks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    own = np.sqrt(np.maximum(texts.sum(axis=1, keepdims=True), 1))
    return (texts @ landmarks) / own / sizes


def train(
    labelled: DataFrame, max_training: int = 2000, max_landmarks: int = 256, ridge: float = 0.01
) -> LanguageModel:
    """Fit on ``id``, ``text`` and ``lang`` of at most ``max_training`` texts, an equal share for each language.

    Rows without a language or without a text don't count. Tasks reduce the
    sampled texts to slots, so the driver gets a bounded number of bits each.
    """
    usable = labelled.where("lang is not null and text is not null").select("id", "text", "lang")
    languages = sorted(r.lang for r in usable.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0, np.float32), np.zeros((0, 0), np.float32))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(present(x)).tobytes() for x in texts])

    sample = sample_by_group(usable, "lang", max(1, max_training // len(languages)))
    rows = sorted(sample.select("id", "lang", packed("text").alias("bits")).collect(), key=lambda r: (r.lang, r.id is None, r.id, r.bits))
    texts = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    chosen = np.unique(np.linspace(0, len(rows) - 1, min(max_landmarks, len(rows))).astype(int))
    landmarks = texts[chosen].T.astype(np.float32)
    sizes = np.sqrt(np.maximum(landmarks.sum(axis=0), 1))
    kernel = np.concatenate([_kernel(texts[k : k + BATCH].astype(np.float32), landmarks, sizes) for k in range(0, len(rows), BATCH)])
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    strong = values > 1e-6 * values[-1]
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    points = kernel @ whiten
    wanted = np.array([[r.lang == x for x in languages] for r in rows], float)
    fitted = np.linalg.solve(points.T @ points + ridge * np.eye(points.shape[1]), points.T @ wanted)
    return LanguageModel(languages, landmarks.astype(np.uint8), sizes.astype(np.float32), (whiten @ fitted).astype(np.float32))


def predicted(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``language``: ``lang`` and ``score`` (0 to 1).

    A null text, one without any letter, and every text if nothing was learned
    are ``und`` with score 0. A column named ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        landmarks = m.landmarks.astype(np.float32)
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            readable = [k for k, x in enumerate(texts) if x and m.languages and any(map(str.isalpha, x))]
            for k in range(0, len(readable), BATCH):
                some = readable[k : k + BATCH]
                rows = np.stack([present(texts.iat[i]) for i in some]).astype(np.float32)
                found = _kernel(rows, landmarks, m.sizes) @ m.weights
                best = found.argmax(axis=1)
                names[some] = [m.languages[b] for b in best]
                scores[some] = np.clip(found[np.arange(len(some)), best], 0, 1)
            yield pd.DataFrame({"lang": names, "score": scores})

    return docs.withColumn("language", classify(F.col(text_col)))
