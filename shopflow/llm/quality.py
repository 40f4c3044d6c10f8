"""Scoring text quality with a generalised additive model with pairwise interactions.

Training boosts shallow trees in cycles: each tree sees one feature, or one
pair of features, and adds a small step to that feature's lookup table. The
finished model is nothing but tables. A text's score is the sum of one entry
per table, looked up by the bins its features fall in.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import as_bytes

FEATURES = (
    "log_bytes", "word_bytes", "space_share", "upper_share", "digit_share", "stop_share", "comma_share", "mark_share",
    "other_share", "non_ascii_share", "lines_per_word", "distinct_word_share", "commonest_word_share", "short_word_share",
    "repeated_line_share", "compression_ratio",
)
#: Labelled rows that training uses at most, chosen by hash: they are fitted on the driver.
MAX_TRAINING_ROWS = 20_000

_CLASSES = np.zeros((256, 8))
for _i, _chars in enumerate((b" \t\n\v\f\r", bytes(range(65, 91)), b"0123456789", b".!?", b",;:'\"-()", b"#*$%&|<>{}[]\\^~=+@_/")):
    _CLASSES[list(_chars), _i] = 1
_CLASSES[128:, 6] = 1
_CLASSES[97:123, 7] = 1


def features(data: bytes) -> np.ndarray:
    """The FEATURES of one text in UTF-8; an empty text has a row of zeros."""
    words = data.split()
    if not words:
        return np.zeros(len(FEATURES))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / len(data)
    space, upper, digit, stop, comma, mark, non_ascii, lower = shares
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line]
    n = len(words)
    return np.array([
        np.log1p(len(data)), len(data) / n, space, upper, digit, stop, comma, mark, 1 - shares.sum(), non_ascii,
        len(lines) / n, len(counts) / n, max(counts.values()) / n, sum(len(w) < 4 for w in words) / n,
        1 - len(set(lines)) / max(1, len(lines)), len(data) / len(zstandard.compress(data, 3)),
    ])


@dataclass
class AdditiveModel:
    """Lookup tables: one per feature, and one per chosen pair of features over coarser bins."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    single: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of features."""
        total = np.full(len(x), self.intercept)
        for i, table in enumerate(self.single):
            total += table[np.searchsorted(self.edges[i], x[:, i])]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Newton step of a tree with up to three leaves over one feature's bins, from gradients and curvatures per bin."""
    step, parts = np.zeros(len(g)), [(0, len(g))]
    for _ in range(2):
        best = (1e-9, 0, 0)
        for k, (a, b) in enumerate(parts):
            if b - a > 1:
                left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gains = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
                best = max(best, (float(gains.max()), k, a + 1 + int(gains.argmax())))
        if not best[2]:
            break
        a, b = parts.pop(best[1])
        parts += [(a, best[2]), (best[2], b)]
    for a, b in parts:
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return step


def _pair_step(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Newton step of a tree that cuts both features once, and its gain."""
    sums = [np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (g, h)]
    if min(g.shape) < 2:
        return np.zeros_like(g), 0.0
    corners = []
    for s in sums:
        low = s[1:-1, 1:-1]
        top, left, all_ = s[1:-1, -1:], s[-1:, 1:-1], s[-1, -1]
        corners.append((low, top - low, left - low, all_ - top - left + low))
    gains = sum(_gain(a, b) for a, b in zip(*corners, strict=True)) - _gain(g.sum(), h.sum())
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = [float(a[i, j] / (b[i, j] + 1.0)) for a, b in zip(*corners, strict=True)]
    step = np.empty_like(g)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = values
    return step, float(gains[i, j])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32, coarse_bins: int = 8,
        n_pairs: int = 6) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels.

    With labels of one kind only, or none, every text gets the same score.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(prior / (1 - prior))))
    if len(y) == 0 or y.min() == y.max():
        return model
    model.edges = [_edges(c, bins) for c in x.T]
    model.coarse = [_edges(c, coarse_bins) for c in x.T]
    model.single = [np.zeros(len(e) + 1) for e in model.edges]
    placed = [np.searchsorted(e, c) for e, c in zip(model.edges, x.T, strict=True)]
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for at, table in zip(placed, model.single, strict=True):
            g, h = slopes()
            step = rate * _step(np.bincount(at, g, len(table)), np.bincount(at, h, len(table)))
            table += step
            total += step[at]

    coarse = [np.searchsorted(e, c) for e, c in zip(model.coarse, x.T, strict=True)]

    def pair_step(i: int, j: int) -> tuple[np.ndarray, float, np.ndarray]:
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        at, (g, h) = coarse[i] * shape[1] + coarse[j], slopes()
        return *_pair_step(*(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))), at

    gains = {pair: pair_step(*pair)[1] for pair in combinations(range(x.shape[1]), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((len(model.coarse[pair[0]]) + 1, len(model.coarse[pair[1]]) + 1))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step, _gained, at = pair_step(*pair)
            table += rate * step
            total += rate * step.ravel()[at]
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on the labelled documents that are not held out, `max_rows` of them at most.

    Labels without a document, documents without a text and missing labels
    play no part. Only features and labels reach the driver.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.arrow_udf("array<double>")
    def measured(text: pa.Array) -> pa.Array:
        return pa.array([features(data) for data in as_bytes(text)], pa.list_(pa.float64()))

    rows = (docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", measured("text").alias("x")).toPandas().sort_values(["doc_id", "label"]))
    x = np.stack(rows["x"].to_numpy()) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(x, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, accept: float = 0.3) -> DataFrame:
    """All columns of the documents, with `score` (0 to 1, higher is better) and `predicted` (1 from `accept` on).

    Only the text counts. A missing text is scored as an empty one, repeated
    rows get equal scores, and an empty table gives an empty result. Columns
    already called `score` or `predicted` are replaced.
    """

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        found = [features(data) for data in as_bytes(text)]
        return pa.array(model.scores(np.stack(found)) if found else [], pa.float64())

    return (docs.withColumn("score", score(F.col("text").cast("string")))
            .withColumn("predicted", (F.col("score") >= accept).cast("int")))
