"""Text quality scores from a generalised additive model with pairs.

Every feature of a text has a lookup table over its bins, and a few pairs of
features have one over both. The tables are learnt by boosting: shallow trees
on one feature at a time, in turn, each adding a small correction. A score is
the sum of the looked-up values, so any score can be read off the tables.

The tables are fitted on a bounded sample of labelled documents; scoring runs
over every whole text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tokens import rows_of

#: Labelled documents that are gathered for fitting, at most.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
FEATURES = ("words", "word_length", "distinct_words", "symbols", "capital_words", "word_runs", "distinct_lines",
            "digits", "stops", "exclamations", "words_per_line")
SYMBOLS = "#*$%&|<>{}[]\\~^_="


def text_features(text: str | None) -> list[float]:
    """The features of a whole text, in the order of ``FEATURES``; null counts as empty."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n, count = max(len(words), 1), text.count
    return [np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n, sum(map(count, SYMBOLS)) / n,
            sum(map(str.isupper, words)) / n, sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / max(len(lines), 1), sum(map(count, "0123456789")) / n,
            (count(".") + count(",")) / n, count("!") / n, np.log1p(len(words) / max(len(lines), 1))]


@dataclass
class AdditiveModel:
    """Lookup tables whose values add up to the log-odds of label 1."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, column, side="right")
                         for edge, column in zip(self.edges, features.T)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        bins = self.bins(features)
        total = self.intercept + sum(table[column] for table, column in zip(self.tables, bins.T))
        for (a, b), table in self.pairs.items():
            total = total + table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150,
                       pair_count: int = 4, pair_rounds: int = 40, rate: float = 0.1) -> AdditiveModel:
    """Boost one feature after the other, then the pairs that explain most of the rest.

    With no rows, or rows of one label, the model is the smoothed share of label 1.
    """
    width = features.shape[1] if features.ndim == 2 else len(FEATURES)
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(features[:, j], quantiles)) if len(labels) else np.zeros(0) for j in range(width)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(edge) + 1) for edge in edges])
    if len(np.unique(labels)) < 2:
        return model
    binned = model.bins(features)
    total = np.full(len(labels), model.intercept)

    def slopes():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            slope, weight = slopes()
            step = rate * shallow_tree(np.bincount(binned[:, j], slope, len(table)),
                                       np.bincount(binned[:, j], weight, len(table)))
            table += step
            total += step[binned[:, j]]

    def grids(a: int, b: int):
        shape = len(model.tables[a]), len(model.tables[b])
        cells = binned[:, a] * shape[1] + binned[:, b]
        return cells, [np.bincount(cells, values, shape[0] * shape[1]).reshape(shape) for values in slopes()]

    gains = {(a, b): best_quadrants(*grids(a, b)[1])[0] for a, b in combinations(range(width), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:pair_count]
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in chosen}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            cells, sums = grids(a, b)
            step = rate * best_quadrants(*sums)[1]
            table += step
            total += step.ravel()[cells]
    return model


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree on ordered bins: the value of each bin's leaf."""
    leaf = np.full(len(slope), slope.sum() / (weight.sum() + 1))
    if depth == 0 or len(slope) < 2:
        return leaf
    left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left ** 2 / (left_weight + 1) + (slope.sum() - left) ** 2 / (weight.sum() - left_weight + 1)
    cut = int(gain.argmax()) + 1
    return np.concatenate([shallow_tree(slope[:cut], weight[:cut], depth - 1),
                           shallow_tree(slope[cut:], weight[cut:], depth - 1)])


def best_quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The cut of a grid into four quarters that explains most: its gain and the cells' values."""
    if min(slope.shape) < 2:
        return 0.0, np.zeros_like(slope)

    def quarters(grid):
        top = grid.cumsum(0).cumsum(1)
        rows, columns, corner = top[:-1, -1:], top[-1:, :-1], top[:-1, :-1]
        return [corner, rows - corner, columns - corner, top[-1, -1] - rows - columns + corner]

    sums = list(zip(quarters(slope), quarters(weight)))
    gain = sum(s ** 2 / (w + 1) for s, w in sums)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    leaves = [s[i, j] / (w[i, j] + 1) for s, w in sums]
    values = np.empty_like(slope)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaves
    return float(gain.max()), values


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on up to ``sample_rows`` of the labelled documents, picked by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``quality``, 1 for good text; null labels are left out.
    """
    sample = (labels.where("quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measure(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [(doc_id, float(quality), text_features(text))
                    for text, doc_id, quality in rows_of([batch], "text", "doc_id", "quality")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([row[0] for row in rows], pa.int64()),
                "quality": pa.array([row[1] for row in rows], pa.float64()),
                "features": pa.array([row[2] for row in rows], pa.list_(pa.float64()))})

    rows = sorted(chosen.mapInArrow(measure, "doc_id long, quality double, features array<double>").collect())
    features = np.array([row.features for row in rows]).reshape(len(rows), len(FEATURES))
    return fit_additive_model(features, np.array([row.quality for row in rows]))


def score_quality(documents: DataFrame, model: AdditiveModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``quality_score`` from 0 to 1 for every whole text."""
    import pyarrow as pa
    from pyspark.sql.types import DoubleType, StructField, StructType

    kept = documents.select(*dict.fromkeys([*keep, "text"]))
    names = list(keep)

    def score(batches):
        for batch in batches:
            features = [text_features(text) for text, in rows_of([batch], "text")]
            scores = model.score(np.array(features)) if features else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(scores)],
                                             names=[*names, "quality_score"])

    fields = [kept.schema[name] for name in names]
    return kept.mapInArrow(score, StructType([*fields, StructField("quality_score", DoubleType())]))
