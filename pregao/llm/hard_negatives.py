"""Hard negatives for contrastive training, found by the threshold algorithm.

An anchor's positives are the rows of its own label that score highest with it;
the hard negatives of a positive are rows of other labels that score almost as
high. Rows are searched through one sorted list per component: an anchor reads
each list from the end that adds most to its score, scores whatever it meets in
full, and stops once no row it has not met can get among the best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pregao.llm.tables import stored

#: Rows in a block of candidates or of anchors, about.
BLOCK = 8192
#: Components are cut to this size, so that a score of up to 2,048 of them fits a long.
LARGEST = 1 << 26
#: Places read from every list before the first test; each further stretch is twice as long.
STRETCH = 32
NONE = np.iinfo(np.int64).min


class SortedLists:
    """Rows with one list per component, by its value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window (lowest, highest score) the places of its k best allowed rows, ties to the smaller id."""
        n, up, down = len(self.ids), np.nonzero(anchor >= 0)[0], np.nonzero(anchor < 0)[0]
        scores, known, depth, stretch = np.zeros(n, self.vectors.dtype), np.zeros(n, bool), 0, STRETCH
        while depth < n:
            reach = min(n, depth + stretch)
            met = np.zeros(n, bool)
            met[self.order[n - reach:n - depth, up]] = True
            met[self.order[depth:reach, down]] = True
            rows = np.nonzero(met & allowed & ~known)[0]
            scores[rows] = self.vectors[rows] @ anchor
            known[rows] = True
            depth, stretch = reach, stretch * 2
            # A row not yet met has at most the last value read from each list.
            most = self.vectors[self.order[n - reach, up], up] @ anchor[up] + self.vectors[self.order[reach - 1, down], down] @ anchor[down]
            seen = scores[known]
            if all(most < self._needed(seen, low, high, k) for low, high in windows):
                break
        rows = np.nonzero(known)[0]
        found = []
        for low, high in windows:
            inside = rows[(scores[rows] >= low) & (scores[rows] <= high)]
            found.append(inside[np.lexsort((self.ids[inside], -scores[inside]))[:k]])
        return found

    @staticmethod
    def _needed(scores: np.ndarray, low: int, high: int, k: int) -> int:
        """The score of the k-th best row of a window, or its lower end while it has fewer."""
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else low


def _searched(rows: DataFrame, anchors: DataFrame, size: tuple[int, int], k: int, share: int | None) -> DataFrame:
    """(anchor_id, top, vec_id, score): the k best rows for each score in `tops` of the anchors.

    Without a share, rows of the anchor's label; with one, rows of other labels that
    score between that share of the top, in percent, and the top.
    """
    row_blocks, anchor_blocks = size

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return side.select("*", F.size("v").alias("dimensions"), block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            vectors, asked = np.stack(left.v), np.stack(right.v)
            if float(np.abs(vectors).max()) * float(np.abs(asked).max()) * vectors.shape[1] < 2**53:
                vectors, asked = vectors.astype(float), asked.astype(float)  # still exact, and faster
            ids, labels = left.vec_id.to_numpy(), left.label.to_numpy()
            lists = SortedLists(ids, labels, vectors)
            own = {}
            for anchor, anchor_id, label, tops in zip(asked, right.vec_id, right.label, right.tops):
                if share is None:
                    if label not in own:
                        same = labels == label
                        own[label] = SortedLists(ids[same], labels[same], vectors[same])
                    source, windows = own[label], [(NONE, -NONE - 1)]
                    allowed = source.ids != anchor_id
                else:
                    source, windows = lists, [(-(-share * int(top) // 100), int(top)) for top in tops]
                    allowed = labels != label
                for top, places in zip(tops, source.best(anchor, allowed, windows, k)):
                    out += [(anchor_id, top, i, s) for i, s in zip(source.ids[places], (source.vectors[places] @ anchor).astype("int64"))]
        return pd.DataFrame(out, columns=["anchor_id", "top", "vec_id", "score"]).astype("int64")

    keys = ["dimensions", "row_block", "anchor_block"]
    left = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(keys)
    right = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(keys)
    found = left.cogroup(right).applyInPandas(search, "anchor_id long, top long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` has vec_id, label and embedding; is_anchor picks the anchors by vec_id.
    A component x counts as floor(scale * x), and a score is the integer inner
    product with the anchor. Each anchor has its best `positives` other rows of
    the same label, and each of those the best `negatives` rows of other labels
    that reach `share` percent of its score and do not exceed it. Ties go to the
    smaller vec_id. Positives without such rows give none.

    Rows without an id, a label or a component, and those with a null or
    non-finite component, take no part. Of rows with one id, one takes part.
    Vectors of different length never meet.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size(vector) > 0))
    one = usable.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("v")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    points = stored(one.select("vec_id", "row.label", "row.v"))
    anchors = points.where(is_anchor)
    size = tuple(max(1, -(-side.count() // BLOCK)) for side in (points, anchors))

    alike = stored(_searched(points, anchors.withColumn("tops", F.array(F.lit(0).cast("long"))), size, positives, None).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    tops = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("tops"))
    unlike = _searched(points, stored(anchors.join(tops, "vec_id")), size, negatives, share)
    unlike = unlike.select("anchor_id", F.col("top").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return alike.join(unlike, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
