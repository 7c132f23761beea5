"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after another. Each classifier sees which words
and word beginnings a text holds, and the probabilities of the categories before
its own. In training these come from models that did not see the text (out of
fold), as they will be for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.llm.textbytes import PUNCTUATION, SpanHasher, chunks, words
from rxtide.session import ship_package

FEATURES = 1 << 20
BEGINNINGS = (4, 5)


def word_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and hashed features: every word and its first 4 and 5 bytes."""
    hasher = SpanHasher(3)
    for first, offsets, data in chunks(column):
        start, end, text = words(data, offsets, PUNCTUATION)
        hasher.load(data)
        found = [hasher.spans(start, end)] + [hasher.spans(start, np.minimum(start + n, end)) + np.uint64(n) for n in BEGINNINGS]
        yield np.tile(text, len(found)) + first, (np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of an L2-penalised logistic regression by accelerated gradient descent; the last is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    rate = 4 * len(x) / float(np.linalg.norm(x.T @ x, 2))
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(x)
        slope[:-1] += penalty * ahead[:-1]
        new = ahead - rate * slope
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def best_cut(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that divides best by F1, in the middle of the gap it lies in.

    Without a positive label nothing is known to reach any probability: infinity.
    """
    if not y.any():
        return float("inf")
    order = np.argsort(-p)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + max(1, y.sum()))
    k = int(f1.argmax())
    return float((p[order[k]] + (p[order[k + 1]] if k + 1 < len(p) else 0)) / 2)


@dataclass
class ToxicityChain:
    """Chosen features, each category's weights, and the probability from which it applies.

    A weight vector covers the features, the categories before and an intercept.
    """

    categories: list[str]
    features: np.ndarray
    weights: list[np.ndarray]
    cuts: list[float]

    @classmethod
    def fit(cls, categories: list[str], text: np.ndarray, feature: np.ndarray, labels: np.ndarray,
            features_each: int = 300, folds: int = 4) -> ToxicityChain:
        """Train the chain on distinct (text, feature) pairs and one row of labels per text."""
        n, total = len(labels), np.bincount(feature, minlength=FEATURES)
        chosen: set[int] = set()
        for y in labels.T:
            inside = np.bincount(feature, weights=y[text], minlength=FEATURES)
            expected = total * y.mean()
            gain = np.where(total >= 3, (inside - expected) ** 2 / np.maximum(expected * (1 - total / n), 1e-9), 0)
            chosen.update(np.argsort(-gain, kind="stable")[:features_each].tolist())
        features = np.array(sorted(chosen))
        at = np.minimum(np.searchsorted(features, feature), len(features) - 1)
        own = features[at] == feature
        x = np.zeros((n, len(features)))
        x[text[own], at[own]] = 1
        fold = np.random.default_rng(5).permutation(n) % folds
        weights, cuts = [], []
        for y in labels.T:
            unseen = np.zeros(n)
            for k in range(folds):
                unseen[fold == k] = _probability(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
            weights.append(fit_logistic(x, y))
            cuts.append(best_cut(unseen, y))
            x = np.hstack([x, unseen[:, None]])
        return cls(categories, features, weights, cuts)

    def predict(self, column: pa.Array) -> np.ndarray:
        """Every category's probability for every text."""
        place = np.full(FEATURES, -1, dtype=np.int32)
        place[self.features] = np.arange(len(self.features))
        sums = np.zeros((len(column), len(self.weights)))
        for text, feature in word_features(column):
            at = place[feature]
            pairs = np.unique(text[at >= 0] * len(self.features) + at[at >= 0])
            text, at = np.divmod(pairs, len(self.features))
            for j, w in enumerate(self.weights):
                sums[:, j] += np.bincount(text, weights=w[at], minlength=len(column))
        out = np.zeros_like(sums)
        for j, w in enumerate(self.weights):
            chained = out[:, :j] @ w[len(self.features) : len(self.features) + j]
            out[:, j] = 1 / (1 + np.exp(-np.clip(sums[:, j] + chained + w[-1], -30, 30)))
        return out


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], most_docs: int = 10_000) -> ToxicityChain:
    """Train on at most ``most_docs`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and one 0/1 column per category, in the order of the
    chain. Rows with a null label are left out. Without any labelled document, or for a
    category that no labelled document has, the chain says that no text belongs to it.
    """
    sample = (labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs))
    chosen = docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(sample), "doc_id")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(t * FEATURES + f) for t, f in word_features(batch.column(0))]
            text, feature = np.divmod(np.concatenate(found), FEATURES)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            rows = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), *batch.columns[1:]],
                                             names=["features", *categories])

    ship_package(docs.sparkSession)
    fields = ", ".join(f"`{c}` double" for c in categories)
    rows = (chosen.select("text", *[F.col(c).cast("double").alias(c) for c in categories])
            .mapInArrow(distinct, f"features binary, {fields}").toPandas())
    if not len(rows):
        never = [np.append(np.zeros(j), -30.0) for j in range(len(categories))]
        return ToxicityChain(categories, np.zeros(0, dtype=np.int64), never, [float("inf")] * len(categories))
    found = [np.frombuffer(x, dtype=np.int32) for x in rows["features"]]
    text = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return ToxicityChain.fit(categories, text, np.concatenate(found).astype(np.int64), rows[categories].to_numpy())


def predict_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``docs`` without its text, with ``p_<category>`` and ``is_<category>`` for every category.

    A null or empty text holds no words and gets the chain's base rates. Every
    row is judged by itself; columns with those names are replaced.
    """
    new = [f"{kind}_{c}" for c in chain.categories for kind in ("p", "is")]
    kept = docs.drop(*new)
    text_at = kept.columns.index("text")
    names = [*(c for c in kept.columns if c != "text"), *new]
    shared = docs.sparkSession.sparkContext.broadcast(vars(chain))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityChain(**shared.value)
        for batch in batches:
            columns = [c for i, c in enumerate(batch.columns) if i != text_at]
            for p, cut in zip(own.predict(batch.column(text_at)).T, own.cuts):
                columns += [pa.array(p), pa.array(p >= cut)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    ship_package(docs.sparkSession)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    fields += [f"`{c}` {'double' if c[0] == 'p' else 'boolean'}" for c in new]
    return kept.withColumn("text", F.lower("text")).mapInArrow(predict, ", ".join(fields))
