"""Quality scores of texts: a Gaussian-kernel classifier over document statistics.

Random Fourier features stand in for the Gaussian kernel, so that ridge
regression on them needs only sums over the labelled rows: each partition adds
up its part of the normal equations. Isotonic regression then turns the
raw values into probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import labelled_sample, stored

#: Letters apart, the characters that written prose needs.
PROSE = " \n.,;:'\"-?!()"
STATISTICS = 18


def statistics(text: str) -> list[float]:
    """What the classifier knows of a text; every entry is finite, for an empty text too."""
    n, words = len(text), text.split()
    count = Counter(text)
    letters = sum(k for c, k in count.items() if c.isalpha())
    upper = sum(k for c, k in count.items() if c.isupper())
    digits = sum(k for c, k in count.items() if c.isdigit())
    spaces = sum(k for c, k in count.items() if c.isspace())
    other = n - letters - digits - spaces - sum(count[c] for c in PROSE if not c.isspace())
    lines = [line for line in text.split("\n") if line.strip()]
    often = Counter(w.lower() for w in words)
    m, rows = max(1, len(words)), max(1, len(lines))
    encoded = text.encode("utf-8", "replace")
    sizes = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    return [
        np.log1p(n), np.log1p(len(words)), sizes.mean(), sizes.std(),
        letters / max(1, n), upper / max(1, letters), digits / max(1, n), spaces / max(1, n), other / max(1, n),
        (count["."] + count[","]) / m, (count["!"] + count["?"]) / m, (count["|"] + count["\t"]) / m,
        len(often) / m, max(often.values(), default=0) / m, sum(a == b for a, b in zip(words, words[1:])) / m,
        np.log1p(len(words) / rows), len(set(lines)) / rows, len(zlib.compress(encoded, 1)) / (len(encoded) + 20),
    ]


def _statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t or "") for t in texts], float).reshape(-1, STATISTICS)


def isotonic(values: np.ndarray, sums: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Levels (value, mean) of the best rising fit to label means at ascending values."""
    levels: list[list[float]] = []
    for v, s, w in zip(values, sums, weights):
        levels.append([v, s, w])
        while len(levels) > 1 and levels[-2][1] * levels[-1][2] >= levels[-1][1] * levels[-2][2]:
            v0, s1, w1 = levels.pop()
            levels[-1] = [max(levels[-1][0], v0), levels[-1][1] + s1, levels[-1][2] + w1]
    found = np.array(levels, float).reshape(-1, 3)
    return found[:, 0], found[:, 1] / found[:, 2]


@dataclass
class QualityModel:
    """A trained classifier; `score` is a column over whole texts. Null texts count as empty."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray
    #: Whether labels of both kinds were there to fit the weights and the levels; if not, scores say nothing.
    usable: bool = False

    def mapped(self, found: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant."""
        z = np.clip((found - self.mean) / self.spread, -6, 6)
        wave = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.column_stack([np.ones(len(z)), wave])

    def raw(self, found: np.ndarray) -> np.ndarray:
        return self.mapped(found) @ self.weights

    def probability(self, found: np.ndarray) -> np.ndarray:
        # Levels are fitted to rounded values.
        at = np.searchsorted(self.steps, np.round(self.raw(found), 3), side="left")
        return self.levels[np.minimum(at, len(self.levels) - 1)]

    def score(self, text):
        """Column: probability of label 1, from 0 to 1."""

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probability(_statistics_of(texts)))

        return of(text)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000, features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Train on documents (doc_id, text) that `labels` (doc_id, quality) marks.

    sample_rows bounds the labelled documents used. Four fifths of them fit
    the ridge weights, the rest the isotonic levels. width is the kernel's, in
    standard deviations of the statistics. Without labels every score is 0.5.
    The model is `usable` only if both parts had labels of both kinds.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    known = stored(sample.repartition(32, "text").mapInPandas(_measured, "found array<double>, label int, part int"))
    moments = known.mapInPandas(_moments, "rows double, total array<double>, squares array<double>").toPandas()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros(STATISTICS), np.ones(STATISTICS), rng.normal(size=(STATISTICS, features)) / width, rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.zeros(1), np.array([0.5]),
    )
    rows = moments.rows.sum()
    if not rows:
        return model
    model.mean = np.stack(moments.total).sum(0) / rows
    model.spread = np.sqrt(np.maximum(np.stack(moments.squares).sum(0) / rows - model.mean**2, 1e-6))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = model.mapped(np.stack(batch.found))
            sums += x.T @ np.column_stack([x, batch.label])
        yield pd.DataFrame({"sums": [sums.ravel()]})

    # The stored sample has 32 partitions at most, whatever the corpus holds.
    parts = known.where("part > 0").coalesce(32).mapInPandas(equations, "sums array<double>").toPandas()
    sums = np.stack(parts.sums).sum(0).reshape(features + 1, features + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * rows * np.diag([1e-9] + [1 / features] * features), sums[:, -1])

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": np.round(model.raw(np.stack(batch.found)), 3), "label": batch.label})

    held = known.where("part = 0").mapInPandas(values, "value double, label int")
    bins = held.groupBy("value").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("value").toPandas()
    if len(bins):
        # One made-up row of either label at the ends keeps every score between 0 and 1.
        steps = np.concatenate([bins.value[:1], bins.value, bins.value[-1:]])
        good = np.concatenate([[0.0], bins.good, [1.0]])
        fitted, good_fitted = sums[0, 0], sums[0, -1]
        model.usable = bool(0 < good_fitted < fitted and 0 < bins.good.sum() < bins.n.sum())
        model.steps, model.levels = isotonic(steps, good, np.concatenate([[1.0], bins.n, [1.0]]))
    return model


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [zlib.crc32(t.encode("utf-8", "replace")) % 5 for t in batch.text]
        yield pd.DataFrame({"found": list(_statistics_of(batch.text)), "label": batch.label, "part": np.array(parts, "int32")})


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            found = np.stack(batch.found)
            yield pd.DataFrame({"rows": [float(len(found))], "total": [found.sum(0)], "squares": [(found**2).sum(0)]})
