"""A quality classifier that stays readable: an additive model with pairwise interactions.

Each feature of a text falls into a bin, and a lookup table says how much the bin adds to
the log-odds of good quality. Tables are learned by cyclic boosting: shallow trees are
fitted to one feature at a time, in turn, so no feature takes credit for another. Then
pairs of features whose joint bins explain most of what is left get tables of their own.
Scoring a batch of texts is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm import arrow
from leavewise.llm.text_stats import text_stats

BINS = 32
PAIR_BINS = 8
FEATURES = [
    "log_words", "word_length", "symbols", "capitals", "digits", "marks", "repeated_words", "repeated_lines", "distinct_words", "line_words"
]


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text, all finite; an empty text has zeros."""
    s, _, _ = text_stats(texts)
    words, characters = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    columns = [np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / characters, s["n_upper"] / characters, s["n_digits"] / characters]
    columns += [s["n_marks"] / characters, s["n_repeat_words"] / words, s["n_dup_lines"] / np.maximum(s["n_lines"], 1)]
    columns += [s["n_distinct"] / words, np.log1p(s["n_words"] / np.maximum(s["n_lines"], 1))]
    return np.column_stack(columns)


def edges_of(values: np.ndarray, bins: int) -> np.ndarray:
    """Cut points that put about as many values into each bin."""
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else np.zeros(0)


def step_table(bins: np.ndarray, size: int, gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree with few leaves over ordered bins, fitted to the gradient: the step for each bin."""
    g, w = np.bincount(bins, gradient, size), np.bincount(bins, weight, size)
    cuts = [0, size]
    for _ in range(leaves - 1):
        best = (0.0, None)
        for a, b in zip(cuts, cuts[1:]):
            gs, ws = np.cumsum(g[a:b]), np.cumsum(w[a:b])
            gain = gs**2 / (ws + 1) + (gs[-1] - gs) ** 2 / (ws[-1] - ws + 1) - gs[-1] ** 2 / (ws[-1] + 1)
            if len(gain) > 1 and gain[:-1].max() > best[0]:
                best = (gain[:-1].max(), a + int(gain[:-1].argmax()) + 1)
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, g[a:b].sum() / (w[a:b].sum() + 1)) for a, b in zip(cuts, cuts[1:])])


@dataclass
class AdditiveModel:
    """Log-odds as a sum of lookup tables over single features and pairs of them."""

    start: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.15) -> AdditiveModel:
        """Learn from rows of features and labels of 0 or 1. Without rows every score is one half."""
        odds = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        model = cls(odds, [edges_of(c, BINS) for c in x.T], [edges_of(c, PAIR_BINS) for c in x.T], [])
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        if not len(y):
            return model
        bins = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, x.T, strict=True)]
        total = np.full(len(y), odds)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for table, own in zip(model.tables, bins, strict=True):
                step = rate * step_table(own, len(table), *slopes())
                table += step
                total += step[own]
        coarse = [np.searchsorted(e, c, side="right") for e, c in zip(model.pair_edges, x.T, strict=True)]
        gradient, weight = slopes()
        joint = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(x.shape[1]), 2)}
        size = PAIR_BINS * PAIR_BINS
        gain = {p: (np.bincount(b, gradient, size) ** 2 / (np.bincount(b, weight, size) + 1)).sum() for p, b in joint.items()}
        for pair in sorted(gain, key=gain.get, reverse=True)[:pairs]:
            model.pairs[pair] = np.zeros(size)
        for _ in range(rounds // 3):
            for pair, table in model.pairs.items():
                gradient, weight = slopes()
                step = rate * np.bincount(joint[pair], gradient, size) / (np.bincount(joint[pair], weight, size) + 5)
                table += step
                total += step[joint[pair]]
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for table, edges, column in zip(self.tables, self.edges, x.T, strict=True):
            total += table[np.searchsorted(edges, column, side="right")]
        for (i, j), table in self.pairs.items():
            a, b = (np.searchsorted(self.pair_edges[k], x[:, k], side="right") for k in (i, j))
            total += table[a * PAIR_BINS + b]
        return 1 / (1 + np.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> AdditiveModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``sample_rows`` labels are used, picked by a hash of ``doc_id``. Rows without a label are left out.
    """
    place = F.xxhash64("doc_id")
    picked = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(place, "doc_id").limit(sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                x = features(arrow.text_column(part, "text"))
                columns = [part.column("doc_id"), part.column("quality"), arrow.lists(x.reshape(-1), np.full(len(x), x.shape[1]))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "x"])

    # The sample's size is bounded by sample_rows, 16 bytes each.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked.withColumn("quality", F.col("quality").cast("int"))), "doc_id")
    found = sorted(rows.select("doc_id", "quality", "text").mapInArrow(describe, "doc_id bigint, quality int, x array<double>").collect())
    x = np.array([r["x"] for r in found], float).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, np.array([r["quality"] for r in found], float))


def score_quality(docs: DataFrame, model: AdditiveModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The chance that each whole text is of good quality: ``key`` and ``score``. Null is scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow.chunks(batch, "text"):
                scores = shared.value.score(features(arrow.text_column(part, "text")))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores)], ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)


def document_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that never saw the labels of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
