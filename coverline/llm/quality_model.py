"""Text quality scores from a generalised additive model with pairwise interactions.

Every document is described by about twenty counts of its characters, words
and lines.  The model adds one looked-up value per feature and one per chosen
pair of features.  The lookup tables are learned by cyclic boosting: round
after round, each feature in turn gets one shallow tree over its bins, shrunk
by the learning rate.  Scoring bins the features and adds table entries for a
whole Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.llm.common import training_rows

FEATURES = (
    "log_bytes", "log_words", "word_bytes", "letters", "capitals", "digits", "spaces", "sentence_marks", "exclamations",
    "symbols", "bars", "brackets", "non_ascii", "distinct_bytes", "distinct_words", "repeated_next_word",
    "short_words", "log_lines", "distinct_lines", "line_words", "words_per_stop", "capital_words",
)


def _members(chars: bytes) -> np.ndarray:
    mask = np.zeros(256)
    mask[list(chars)] = 1
    return mask


_UPPER = bytes(range(65, 91))
_CLASSES = np.stack([
    _members(_UPPER + bytes(range(97, 123)) + bytes(range(128, 256))), _members(_UPPER), _members(b"0123456789"),
    _members(b" \t\n\r\v\f"), _members(b".,;:"), _members(b"!?"), _members(b"#$%&*+=^~@_/\\<>"), _members(b"|"),
    _members(b"()[]{}\"'`"), _members(bytes(range(128, 256))),
])


def describe(text: str | None) -> list[float]:
    """The features of one text; NULL counts as empty and an empty text has all shares at 0."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    shares = (_CLASSES @ counts) / size
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n, distinct = len(words), set(words)
    stops = int(counts[46] + counts[33] + counts[63])
    per_word = max(n, 1)
    return [
        np.log1p(len(data)), np.log1p(n), len(data) / per_word, *shares, np.count_nonzero(counts) / 100,
        len(distinct) / per_word, sum(map(eq, words, words[1:])) / per_word,
        sum(1 for w in distinct if len(w) < 4) / max(len(distinct), 1), np.log1p(len(lines)),
        len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1), n / (stops + 1),
        sum(1 for w in distinct if w[:1].isupper()) / max(len(distinct), 1),
    ]


def describe_all(texts: pd.Series) -> np.ndarray:
    rows = [describe(t) for t in texts]
    return np.array(rows, dtype=np.float64).reshape(len(rows), len(FEATURES))


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Leaf value per bin of one shallow regression tree over ordered bins."""
    total_g, total_h = grad.sum(), hess.sum()
    if depth and len(grad) > 1:
        left_g, left_h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
        right_g, right_h = total_g - left_g, total_h - left_h
        gain = left_g**2 / (left_h + ridge) + right_g**2 / (right_h + ridge)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total_g**2 / (total_h + ridge) + 1e-9:
            return np.concatenate([_tree(grad[:cut], hess[:cut], depth - 1, ridge), _tree(grad[cut:], hess[cut:], depth - 1, ridge)])
    return np.full(len(grad), total_g / (total_h + ridge))


def _quadrants(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Best split of a two-way table by one cut on each axis: the value of each cell and the gain."""
    cum_g, cum_h = grad.cumsum(0).cumsum(1), hess.cumsum(0).cumsum(1)

    def parts(c: np.ndarray) -> list[np.ndarray]:
        a = c[:-1, :-1]
        rows, columns = c[:-1, -1:], c[-1:, :-1]
        return [a, rows - a, columns - a, c[-1, -1] - rows - columns + a]

    leaves = [g / (h + ridge) for g, h in zip(parts(cum_g), parts(cum_h))]
    gain = sum(g * leaf for g, leaf in zip(parts(cum_g), leaves))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    table = np.empty_like(grad)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :] = leaves[0][i, j], leaves[1][i, j]
    table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = leaves[2][i, j], leaves[3][i, j]
    return table, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per feature pair; ``score`` adds them up."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], side="right")]
        if self.pairs:
            coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.pair_edges)]
            for (i, j), table in zip(self.pairs, self.pair_tables):
                total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _cuts(x: np.ndarray, bins: int) -> list[np.ndarray]:
    at = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(x[:, k], at)) for k in range(x.shape[1])]


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32, n_pairs: int = 10,
        pair_bins: int = 8, ridge: float = 5.0) -> AdditiveModel:
    """Boost the main effects feature by feature, then the strongest pairs on what is left.

    Without rows, or with one class only, the model is a constant (0.5, or near that class).
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    model.edges, model.pair_edges = _cuts(x, bins), _cuts(x, pair_bins)
    binned = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.edges)]
    coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.pair_edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, b in enumerate(binned):
            grad, hess = slopes()
            size = len(model.tables[k])
            step = rate * _tree(np.bincount(b, grad, size), np.bincount(b, hess, size), 2, ridge)
            model.tables[k] += step
            total += step[b]

    def table_of(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        grad, hess = slopes()
        return cell, *(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (grad, hess))

    usable = [k for k, e in enumerate(model.pair_edges) if len(e)]
    gains = {(i, j): _quadrants(*table_of(i, j)[1:], ridge)[1] for i, j in combinations(usable, 2)}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:n_pairs]
    model.pair_tables = [np.zeros((len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)) for i, j in model.pairs]
    for _ in range(rounds // 3):
        for k, (i, j) in enumerate(model.pairs):
            cell, grad, hess = table_of(i, j)
            step = rate * _quadrants(grad, hess, ridge)[0]
            model.pair_tables[k] += step
            total += step.ravel()[cell]
    return model


def train(docs: DataFrame, labels: DataFrame, in_training: Column, label: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents; only their features reach the driver."""
    chosen = training_rows(labels, label, in_training, max_rows)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(describe_all(texts)))

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "y", features("text").alias("x")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable").drop_duplicates("doc_id")
    x = np.array(rows["x"].tolist(), dtype=np.float64).reshape(len(rows), len(FEATURES))
    return fit(x, rows["y"].to_numpy(np.float64))


def score(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """Add the probability of good quality of every whole text (NULL counts as empty)."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(describe_all(texts)))

    return docs.withColumn(column, scored("text"))
