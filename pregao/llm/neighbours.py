"""Nearest neighbours by inner product, searched through low-dimensional projections.

Gaussian projections to a few dimensions keep distances up to a factor that
follows a chi-square law. A kd-tree over the projections yields points by
their projected distance; each is verified on the original vectors. The search
stops once the law says that a nearer point further out is too unlikely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.tables import stored
from pregao.llm.vectors import usable

#: Projected dimensions; even, so that the chi-square law has a short exact form.
PROJECTED = 8
#: Vectors of one tree, and queries that search it together.
BLOCK = 8192
LEAF = 64
SEED = 5


def chi_square_below(x: float, freedom: int = PROJECTED) -> float:
    """Probability that a chi-square variable with an even number of degrees of freedom is below x."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, freedom // 2):
        term *= half / i
        total += term
    return 1.0 - np.exp(-half) * total


def kd_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of the points by leaf, where leaves start, and each leaf's lower and upper corner."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        part = waiting.pop()
        if len(part) <= LEAF:
            leaves.append(part)
            continue
        inside = points[part]
        axis = int(np.argmax(inside.max(0) - inside.min(0)))
        half = len(part) // 2
        part = part[np.argpartition(inside[:, axis], half)]
        waiting += [part[:half], part[half:]]
    starts = np.cumsum([0, *map(len, leaves)])
    return np.concatenate(leaves), starts, np.stack([points[x].min(0) for x in leaves]), np.stack([points[x].max(0) for x in leaves])


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """With one more component that gives all vectors the same length: the nearest is then that of largest inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0.0))
    return np.column_stack([vectors, rest])


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, longest: float, certainty: float) -> pd.DataFrame:
    """Each query's k best found (query_id, vec_id, score), ties to the smaller id."""
    project = np.random.default_rng(SEED).normal(size=(vectors.shape[1] + 1, PROJECTED))
    order, starts, low, high = kd_tree(_lifted(vectors, longest) @ project)
    ids, vectors = ids[order], vectors[order]
    away = np.column_stack([queries, np.zeros(len(queries))]) @ project
    out = []
    for query_id, query, at in zip(query_ids, queries, away):
        bounds = (np.maximum(0.0, np.maximum(low - at, at - high)) ** 2).sum(1)
        near, done, step = np.argsort(bounds), 0, 8
        own, found, scores = query @ query, [], np.empty(0)
        while done < len(near):
            rows = np.concatenate([np.arange(starts[x], starts[x + 1]) for x in near[done:done + step]])
            rows = rows[ids[rows] != query_id]
            found.append(rows)
            scores = np.concatenate([scores, vectors[rows] @ query])
            done += step
            step *= 2
            if done < len(near) and len(scores) >= k:
                distance = longest**2 + own - 2 * np.partition(scores, len(scores) - k)[len(scores) - k]
                if distance <= 0 or chi_square_below(bounds[near[done]] / distance) >= certainty:
                    break
        rows = np.concatenate(found) if found else np.empty(0, int)
        if len(rows) > k:
            # A matrix product may round equal vectors differently, so the best are scored again one by one.
            rows = rows[scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - 1e-9 * max(1.0, longest**2)]
        exact = (vectors[rows] * query).sum(1)
        best = np.lexsort((ids[rows], -exact))[:k]
        out.append(pd.DataFrame({"query_id": np.full(len(best), query_id), "vec_id": ids[rows][best], "score": exact[best]}))
    return pd.concat(out, ignore_index=True)


def _different(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows without repetitions. All rows of an id are in one block, so none is elsewhere."""
    if rows.vec_id.is_unique:
        return rows
    return rows[~pd.DataFrame({"vec_id": rows.vec_id, "v": [v.tobytes() for v in rows.v]}, index=rows.index).duplicated()]


def nearest(rows: DataFrame, is_query: Column, k: int = 20, certainty: float = 0.98) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k rows of largest inner product, the query itself left out.

    `rows` has vec_id and embedding; is_query picks the queries among them.
    All rows are indexed. Blocks of queries meet blocks of rows, and the best
    of all blocks are merged. `certainty` is the probability, for each
    neighbour, that the search does not stop before it. Vectors that are null,
    zero, or have null or non-finite components take no part; vectors of
    different length never meet. Rows with the same id and vector count once.
    """
    vector = F.col("embedding").cast("array<double>")
    points = stored(rows.select("vec_id", vector.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable(vector)))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    size = points.agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("asking"), F.sqrt(F.max(square)).alias("longest")).first()
    row_blocks, query_blocks = (max(1, -(-(n or 0) // BLOCK)) for n in (size.n, size.asking))
    longest = float(size.longest or 0.0)

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return side.select("vec_id", "v", F.size("v").alias("dimensions"), block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    found = "query_id long, vec_id long, score double"

    def searched(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        left, right = _different(left), _different(right)
        return search(left.vec_id.to_numpy(), np.stack(left.v), right.vec_id.to_numpy(), np.stack(right.v), k, longest, certainty)

    keys = ["dimensions", "row_block", "query_block"]
    left = dealt(points, "row_block", row_blocks, "query_block", query_blocks).groupBy(keys)
    right = dealt(points.where("asks"), "query_block", query_blocks, "row_block", row_blocks).groupBy(keys)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = left.cogroup(right).applyInPandas(searched, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "vec_id", "score")
