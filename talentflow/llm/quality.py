"""Document quality from an additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature of a text and one for
some pairs of features. Boosting visits the features in turn, again and again,
and adds to a feature's table a shallow tree that is fitted to what all tables
together still get wrong. A document is scored by adding up its table entries.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.session import limit_text_batches

FEATURES = ("log_words", "mean_word_length", "letters", "upper", "digits", "marks", "repeated_words", "same_as_previous",
            "shouted_words", "words_with_marks", "bars", "line_words", "distinct_words", "top_word")
BINS = 32
PAIR_BINS = 8
# Labelled rows that the model is fitted to; more are left out by a hash of their id.
TRAINING_ROWS = 20_000
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_features(text: str | None) -> list[float]:
    """Figures about a whole text, one for each name in FEATURES; a null text is empty."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words = data.split()
    total = max(1, len(words))
    letters = counts[_LETTER].sum()
    upper = counts[65:91].sum()
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    seen = Counter(words)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    shouted = sum(map(bytes.isupper, words))
    plain = sum(map(bytes.isalpha, words))
    return [np.log1p(len(words)), len(data) / total, letters / size, upper / size, counts[48:58].sum() / size,
            marks / size, 1 - len(seen) / total, repeated / total, shouted / total, 1 - plain / total,
            counts[124] / total, np.log1p(len(words) / (1 + counts[10])), np.log1p(len(seen)),
            max(seen.values(), default=0) / total]


def features(text: Column) -> Column:
    @F.pandas_udf("array<float>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return of(text)


@dataclass
class AdditiveModel:
    """Bin edges of each feature, its table, and tables for pairs of features."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.intercept)
        for column, edges, table in zip(rows.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column)]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], rows[:, i]), np.searchsorted(self.pair_edges[j], rows[:, j])]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over ordered bins: its value in each bin."""
    whole = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth == 0 or len(gradient) < 2:
        return whole
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right_g, right_w = gradient.sum() - left_g, weight.sum() - left_w
    gain = left_g * _leaf(left_g, left_w) + right_g * _leaf(right_g, right_w)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a table into four corners: its gain and its value in each cell."""
    g, w = (np.pad(np.cumsum(np.cumsum(x, 0), 1), ((1, 0), (1, 0))) for x in (gradient, weight))
    best, found = -1.0, np.zeros_like(gradient)
    rows, columns = gradient.shape
    for r in range(1, rows):
        for c in range(1, columns):
            corners = [(slice(0, r), slice(0, c)), (slice(0, r), slice(c, columns)),
                       (slice(r, rows), slice(0, c)), (slice(r, rows), slice(c, columns))]
            sums = [tuple(x[a.stop, b.stop] - x[a.start, b.stop] - x[a.stop, b.start] + x[a.start, b.start] for x in (g, w))
                    for a, b in corners]
            gain = sum(a * _leaf(a, b) for a, b in sums)
            if gain > best:
                best, found = gain, np.zeros_like(gradient)
                for corner, (a, b) in zip(corners, sums):
                    found[corner] = _leaf(a, b)
    return best, found


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_rounds: int = 15, n_pairs: int = 5,
        rate: float = 0.15) -> AdditiveModel:
    """Fits the tables to 0/1 ``labels``; with one kind of label only, every score is its share."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    edges, pair_edges = ([_edges(c, n) for c in rows.T] if len(rows) else [np.zeros(0)] * len(FEATURES)
                         for n in (BINS, PAIR_BINS))
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges], pair_edges, {})
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, c) for e, c in zip(edges, rows.T)]
    total = np.full(len(rows), model.intercept)
    for _ in range(rounds):
        for table, at in zip(model.tables, bins):
            chance = 1 / (1 + np.exp(-total))
            step = rate * _tree(np.bincount(at, labels - chance, len(table)), np.bincount(at, chance * (1 - chance), len(table)))
            table += step
            total += step[at]

    coarse = [np.searchsorted(e, c) for e, c in zip(pair_edges, rows.T)]
    cells = {(i, j): (coarse[i] * (len(pair_edges[j]) + 1) + coarse[j], (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1))
             for i, j in combinations(range(rows.shape[1]), 2)}

    def corner(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        at, shape = cells[pair]
        chance = 1 / (1 + np.exp(-total))
        return _quadrants(np.bincount(at, labels - chance, shape[0] * shape[1]).reshape(shape),
                          np.bincount(at, chance * (1 - chance), shape[0] * shape[1]).reshape(shape))

    chosen = sorted(cells, key=lambda p: -corner(p)[0])[:n_pairs]
    model.pairs = {p: np.zeros(cells[p][1]) for p in chosen}
    for _ in range(pair_rounds):
        for pair in chosen:
            step = rate * corner(pair)[1]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair][0]]
    return model


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the rows whose labels are never learned from; also for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality",
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every row of ``docs`` with ``held_out`` and ``score`` (0 to 1, higher: label 1 likelier).

    ``labels`` (doc_id, ``label``) marks some documents with 0 or 1. The model is
    fitted to at most ``training_rows`` of them, chosen by a hash of the doc_id and
    never held-out ones. Only the texts' features enter it. Null and empty texts
    are scored like any other; null labels are ignored. Columns of ``docs`` named
    ``held_out`` or ``score`` are replaced.
    """
    limit_text_batches(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"))
    sample = (known.where(~held_out(F.col("_id"))).orderBy(F.xxhash64("_id"), "_id", "_label").limit(training_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
            .select("_id", "_label", features(F.col("text")).alias("x")).toPandas())
    rows = rows.assign(order=rows["x"].map(tuple)).sort_values(["_id", "_label", "order"])
    model = fit(np.array(rows["x"].tolist(), np.float64).reshape(-1, len(FEATURES)), rows["_label"].to_numpy(np.float64))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # One text at a time becomes a Python string.
        made = np.array([text_features(t.as_py()) for t in texts], np.float32).astype(np.float64)
        return pa.array(model.score(made.reshape(-1, len(FEATURES))), pa.float64())

    return docs.withColumns({"held_out": held_out(F.col("doc_id")), "score": score(F.col("text"))})
