"""Language identification learned from labelled documents.

Texts become TF-IDF vectors of hashed character pairs and triples. A sparse
multinomial logistic regression is trained on them with the follow-the-
regularised-leader rule and an elastic-net penalty; a temperature fitted on
texts left out of the training turns its outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.shingles import constants
from marketlens.llm.workers import text_slices

UNKNOWN = "und"
FEATURES = 1 << 15
ORDERS = (2, 3)
# Texts per language that the classifier is fitted on.
TEXTS_PER_LANGUAGE = 800
EPOCHS, RATE, SMOOTH, LASSO, RIDGE = 4, 0.5, 1.0, 0.02, 0.01
CALIBRATION_SHARE = 5  # every fifth of those texts is left for the temperature
BLOCK_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features by languages, plus a last row for the constant term
    idf: np.ndarray
    temperature: float


def term_counts(text: str) -> np.ndarray:
    """How often each hashed character pair and triple occurs in the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    factors, counts = constants(max(ORDERS) + 1, 21), np.zeros(FEATURES, dtype=np.int64)
    for first in range(0, len(chars), BLOCK_CHARS):  # bounds the work arrays for very long texts
        for n in ORDERS:
            block = chars[first:first + BLOCK_CHARS + n - 1]
            if len(block) >= n:
                code = block[:len(block) - n + 1] * factors[0]
                for k in range(1, n):
                    code = code + block[k:len(block) - n + 1 + k] * factors[k]
                counts += np.bincount(((code + factors[-1] * np.uint64(n)) >> np.uint64(49)).astype(np.int64), minlength=FEATURES)
    return counts


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's TF-IDF vector of length 1, with a constant term."""
    at = np.flatnonzero(counts)
    x = (1 + np.log(counts[at])) * idf[at]
    return np.append(at, FEATURES), np.append(x / max(np.linalg.norm(x), 1e-12), 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> tuple[np.ndarray, float]:
    """Weights and temperature from sparse vectors and their classes."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - LASSO, 0)
        return -shrunk / ((SMOOTH + np.sqrt(n[at])) / RATE + RIDGE)

    held = np.arange(len(labels)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    order = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in order.permutation(np.flatnonzero(~held)):
            at, x = vectors[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE * w
            n[at] += g * g
    w = weights(slice(None))
    if not held.any():
        return w, 1.0
    scores, truth = np.array([vectors[i][1] @ w[vectors[i][0]] for i in np.flatnonzero(held)]), labels[held]
    grid = np.geomspace(0.25, 20, 101)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    return w, float(grid[int(np.argmin(losses))])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, texts = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            seen += term_counts(text.as_py()) > 0
            texts += 1
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, FEATURES)), pa.array(np.append(seen[at], texts))], ["feature", "texts"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pick, text, lang in zip(batch.column("pick").to_pylist(), batch.column("text"), batch.column("lang").to_pylist()):
            counts = term_counts(text.as_py())
            at = np.flatnonzero(counts)
            rows.append({"pick": pick, "lang": lang, "features": at.tolist(), "counts": counts[at].tolist()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("pick", pa.int64()), ("lang", pa.string()), ("features", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))]))


def _fitted(languages: list[str], idf: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for pick, lang, at, found in zip(*[batch.column(c) for c in ("pick", "lang", "features", "counts")]):
                counts = np.zeros(FEATURES, dtype=np.int64)
                counts[at.values.to_numpy()] = found.values.to_numpy()
                rows.append((pick.as_py(), languages.index(lang.as_py()), _vector(counts, idf)))
        rows.sort(key=lambda r: r[:2])  # so that the model does not depend on how rows were dealt out
        if rows:
            _, labels, vectors = zip(*rows)
            weights, temperature = train(vectors, np.array(labels), len(languages))
            yield pa.RecordBatch.from_pylist([{"weights": weights.astype("<f4").tobytes(), "temperature": temperature}])
    return run


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn languages from ``text`` and ``lang``; rows where either is null teach nothing.

    Feature frequencies come from all rows. The classifier is fitted on at
    most TEXTS_PER_LANGUAGE whole texts of each language, picked by a hash of
    the text, in one task whose size grows with the number of languages alone.
    Repeated texts count once in the fit. An empty table gives a model that
    knows no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    languages = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((FEATURES + 1, 0)), np.zeros(FEATURES), 1.0)
    rows = (labelled.select("text").mapInArrow(_frequencies, "feature bigint, texts bigint")
            .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())
    seen = np.zeros(FEATURES + 1)
    seen[rows["feature"]] = rows["texts"]
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    pick = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    picks = (labelled.select("lang", F.xxhash64("text").alias("pick")).distinct().withColumn("n", pick)
             .where(F.col("n") <= TEXTS_PER_LANGUAGE).select("lang", "pick"))
    sample = (labelled.withColumn("pick", F.xxhash64("text")).join(F.broadcast(picks), ["lang", "pick"], "left_semi")
              .dropDuplicates(["lang", "pick"]).select("pick", "text", "lang"))
    model = sample.mapInArrow(_counted, "pick bigint, lang string, features array<int>, counts array<bigint>").coalesce(1).mapInArrow(
        _fitted(languages, idf), "weights binary, temperature double").first()
    return LanguageModel(languages, np.frombuffer(model["weights"], "<f4").reshape(FEATURES + 1, -1), idf, model["temperature"])


def _predicted(shared, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, idf, temperature = shared.value
        for batch in text_slices(batches):
            languages, scores = [], []
            for text in batch.column(batch.schema.get_field_index("text")):
                text = text.as_py()
                if not known or not text or not any(map(str.isalpha, text)):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at, x = _vector(term_counts(text), idf)
                p = _softmax(x @ weights[at] / temperature)
                languages.append(known[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             names)
    return run


def predict(docs: DataFrame, model: LanguageModel, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds the predicted language and its probability, from ``text`` alone, as columns ``lang`` and ``score``.

    A null text, one without letters, and every text under a model without
    languages is ``und`` with score 0. Texts of any length are read whole.
    Other columns stay; earlier columns of the two names are replaced.
    """
    docs = docs.drop(lang, score)
    schema = T.StructType([*docs.schema, T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())])
    # Plain values, which workers can read without this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.idf, model.temperature))
    return docs.mapInArrow(_predicted(shared, schema.names), schema)
