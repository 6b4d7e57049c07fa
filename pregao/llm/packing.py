"""Packing documents into training sequences by best fit, keeping sources and copies apart.

Sequences hold at most one document of a source and one of a group of
copies. Each open sequence carries both as one bitmap; the search starts at
the tightest sequence that has room and goes on to the next until one is
compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored

#: Documents packed together by one task; groups of sources or copies are dealt evenly over the blocks.
BLOCK_ROWS = 4096
BINS_A_BLOCK = 1 << 20


def best_fit(lengths: list[int], sources: list, copies: list, capacity: int) -> list[int]:
    """The sequence number of each document. Longest first, ties in the order given. Null sources and groups never conflict."""
    bits: dict[tuple, int] = {}
    for kind, values in (("source", sources), ("copies", copies)):
        for value, n in Counter(values).items():
            if n > 1 and value is not None:
                bits[kind, value] = 1 << len(bits)
    open_bins: list[tuple[int, int]] = []
    taken: list[int] = []
    chosen = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size, mine = lengths[i], bits.get(("source", sources[i]), 0) | bits.get(("copies", copies[i]), 0)
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins) and taken[open_bins[at][1]] & mine:
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(taken)
            taken.append(0)
        taken[number] |= mine
        chosen[i] = number
        insort(open_bins, (room - size, number))
    return chosen


def pack(docs: DataFrame, capacity: int) -> DataFrame:
    """(bin_id, doc_id, start, length) for every piece of every document.

    `docs` has doc_id, length (null: 0), source and copies (any type). Lengths
    may count anything, such as tokens. Documents longer than the capacity are
    cut into pieces of that length and a rest; start is where a piece
    begins. Documents of length 0 are packed too, so none is lost.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    size = F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0))
    cut = docs.select("doc_id", F.hash("source").alias("source_key"), F.col("source").isNull().alias("no_source"), F.xxhash64("copies").alias("copies_key"), F.col("copies").isNull().alias("no_copies"), size.alias("size"))
    last = F.greatest(F.ceil(F.col("size") / capacity), F.lit(1)) - 1
    pieces = stored(
        cut.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("piece")).select(
            "doc_id",
            F.when(~F.col("no_source"), F.col("source_key")).cast("long").alias("source"),
            F.when(~F.col("no_copies"), F.col("copies_key")).alias("copies"),
            (F.col("piece") * capacity).alias("start"),
            F.least(F.lit(capacity).cast("long"), F.col("size") - F.col("piece") * capacity).alias("length"),
        )
    )
    blocks = max(1, -(-pieces.count() // BLOCK_ROWS))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that a repeated task numbers the sequences alike.
        rows = rows.sort_values(["doc_id", "start", "length", "source", "copies"], kind="stable")
        plain = {c: [None if pd.isna(v) else v for v in rows[c]] for c in ("source", "copies")}
        chosen = best_fit(rows.length.tolist(), plain["source"], plain["copies"], capacity)
        return rows.assign(bin_id=[int(rows.block.iloc[0]) * BINS_A_BLOCK + c for c in chosen])[["bin_id", "doc_id", "start", "length"]]

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(blocks)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").applyInPandas(packed, f"bin_id long, doc_id {id_type}, start long, length long")


def sequences(docs: DataFrame, plan: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """The plan's pieces with their text; capacity is the plan's, and its lengths must have counted code points.

    `key` names the column of `docs` that the plan has as doc_id. It must be
    unique; the documents' own ids, which the result has, need not be. A text
    is cut in one pass, and its pieces travel by themselves.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = F.when(F.length(text) <= capacity, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{capacity}}}"), F.lit(0)))
    texts = docs.select(F.col(key).alias("text_id"), F.col("doc_id").alias("own_id"), F.posexplode(pieces).alias("piece", "text"))
    here = F.col("doc_id").eqNullSafe(F.col("text_id")) & (F.col("start") == F.col("piece").cast("long") * capacity)
    return plan.join(texts, here).select("bin_id", F.col("own_id").alias("doc_id"), "start", "length", "text")
