"""Language identification with string kernels.

Two texts are alike by the number of character n-grams, of one to three characters, that both contain
(a blended-spectrum presence kernel). A Nyström map over a few landmark texts turns that kernel into
features, and one kernel ridge regression per language scores them. Texts are scored in blocks: a 0/1
matrix of n-grams times the landmarks' n-grams gives the kernel rows, times the weights the scores.

Defined cases: a null text or one without a letter gets `und` with score 0; without any labelled row
every text does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import fresh_name

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 300
"""Labelled texts learned from per language: the documented bound of the training sample."""
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 1e-3
_GRAMS = 3
_HASH_BITS = 18
_BLOCK = 64


@cache
def _folded() -> np.ndarray:
    """Code point to lower-case letter; everything but letters becomes 0."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint32)


def letters(text: str) -> np.ndarray:
    """The text's code points in lower case, each run of other characters as one 0, with a 0 at both ends."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(points) and points.max() >= 1 << 16:
        points = np.array([c if c < 1 << 16 else c * chr(c).isalpha() for c in points.tolist()], np.uint32)
        folded = np.where(points < 1 << 16, _folded()[points & 0xFFFF], points)
    else:
        folded = _folded()[points]
    folded = np.concatenate([[0], folded, [0]]).astype(np.uint32)
    return folded[np.concatenate([[True], (folded[1:] != 0) | (folded[:-1] != 0)])]


def grams(folded: np.ndarray) -> list[np.ndarray]:
    """Hashed n-grams of each length, with repeats."""
    out, code = [], np.zeros(len(folded), np.uint32)
    for n in range(1, _GRAMS + 1):
        code = (code[: len(folded) - n + 1] * np.uint32(0x9E3779B1)) ^ (folded[n - 1 :] + np.uint32(n))
        out.append((code * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _HASH_BITS))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray
    """Hashed n-gram to its column among the landmarks' n-grams; the last column takes all others."""
    landmarks: np.ndarray
    """n-grams by landmarks, 0/1, each landmark divided by the root of its number of n-grams."""
    weights: np.ndarray
    """Landmarks by languages."""

    def presence(self, folded: list[np.ndarray]) -> np.ndarray:
        block = np.zeros((len(folded), len(self.landmarks) + 1), np.float32)
        for row, points in zip(block, folded):
            for codes in grams(points):
                row[self.columns[codes]] = 1
        return block[:, :-1]

    def kernel(self, folded: list[np.ndarray]) -> np.ndarray:
        """Normalised kernel of the texts with every landmark."""
        present = self.presence(folded)
        size = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return (present @ self.landmarks) / size

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return names, scores
        for start in range(0, len(texts), _BLOCK):
            folded = [letters(t or "") for t in texts[start : start + _BLOCK]]
            own = [i for i, points in enumerate(folded) if points.any()]
            if own:
                values = self.kernel([folded[i] for i in own]) @ self.weights
                chance = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
                chance /= chance.sum(axis=1, keepdims=True)
                for i, best, p in zip(own, values.argmax(axis=1), chance.max(axis=1)):
                    names[start + i], scores[start + i] = self.languages[best], float(min(p, 1.0))
        return names, scores


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit on labelled texts; the first `LANDMARKS_PER_LANGUAGE` of each language become landmarks."""
    pairs = [(points, label) for t, label in zip(texts, labels) if (points := letters(t)).any()]
    languages = sorted({label for _, label in pairs})
    if not languages:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0)), np.zeros((0, 0)))
    chosen = [p for name in languages for p in [p for p, label in pairs if label == name][:LANDMARKS_PER_LANGUAGE]]
    owned = [np.unique(np.concatenate(grams(p))) for p in chosen]
    known = np.unique(np.concatenate(owned))
    columns = np.full(1 << _HASH_BITS, len(known), np.int32)
    columns[known] = np.arange(len(known))
    landmarks = np.zeros((len(known), len(chosen)), np.float32)
    for j, codes in enumerate(owned):
        landmarks[columns[codes], j] = 1 / np.sqrt(len(codes))
    model = LanguageModel(languages, columns, landmarks, np.zeros((len(chosen), len(languages)), np.float32))
    between = model.kernel(chosen).astype(float)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    rows = np.concatenate([model.kernel([p for p, _ in pairs[i : i + _BLOCK]]) for i in range(0, len(pairs), _BLOCK)])
    features = rows.astype(float) @ to_features
    # Each language weighs the same in the fit, however many texts it has.
    targets = np.array([[1.0 if label == name else -1.0 for name in languages] for _, label in pairs])
    count = {name: sum(label == name for _, label in pairs) for name in languages}
    share = np.array([1 / count[label] for _, label in pairs])[:, None]
    gram = features.T @ (features * share) + RIDGE * np.eye(features.shape[1])
    model.weights = (to_features @ np.linalg.solve(gram, features.T @ (targets * share))).astype(np.float32)
    return model


def fit_on(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on the rows where `learn` holds and the language is known.

    Per language it takes the `SAMPLE_PER_LANGUAGE` rows with the lowest hash of `key`, so that reruns
    agree; only those rows' texts reach the caller.
    """
    labelled = docs.where(learn & F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    ranked = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang")).withColumn("n", F.row_number().over(order))
    keys = [r.key for r in ranked.where(F.col("n") <= SAMPLE_PER_LANGUAGE).select("key").distinct().collect()]
    sample = labelled.where(F.col(key).isin(keys)).select(F.col(text).alias("t"), F.col(lang).alias("l"), F.col(key).alias("k"))
    # One key may stand for any number of rows, so the bound is applied to the rows themselves too.
    own = Window.partitionBy("l").orderBy(F.xxhash64("k"), "k", "t")
    sample = sample.distinct().withColumn("n", F.row_number().over(own)).where(F.col("n") <= SAMPLE_PER_LANGUAGE)
    rows = sorted(sample.collect(), key=lambda r: (r.k, r.l, r.t))
    return fit([r.t for r in rows], [r.l for r in rows])


def identify(docs: DataFrame, model: LanguageModel, out: str, text: str = "text") -> DataFrame:
    """`docs` with a struct column `out`: lang and score (0 to 1)."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return docs.withColumn(out, predict(F.col(text)))


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` without the rows that hold no language: null texts and texts without a letter."""
    if not model.languages:
        lettered = F.pandas_udf(lambda texts: texts.map(lambda t: bool(letters(t or "").any())).astype(bool), "boolean")
        return docs.where(lettered(F.col(text)))
    out = fresh_name(docs, "identified")
    # Only a text without a letter scores 0; `UNKNOWN` can also be a label that the model learned.
    return identify(docs, model, out, text).where(F.col(f"{out}.score") > 0).drop(out)
