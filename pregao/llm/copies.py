"""Groups of texts that are copies of each other: equal ones, and ones that share most of their passages.

Passages are the runs of five words, letter case aside. For each of many
random orders of all passages a text keeps its first one; two texts keep the
same with the probability that a passage of either is in both. Eight such
choices together make a key, and texts with a key in common are linked: all
but one in a thousand of those that share four fifths of their passages, and
hardly any that share less than a third.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.components import connected_components
from pregao.llm.tables import stored

#: Characters of scripts written without spaces count as words of their own.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿"
WORD = re.compile(f"[{UNSPACED}]|[^\\s{UNSPACED}]+")
PASSAGE = 5
KEYS, CHOICES = 40, 8
#: Passages put in order at once.
BLOCK = 512
_random = np.random.default_rng(11)
FACTORS = (_random.integers(0, 1 << 31, (KEYS * CHOICES, 1)) * 2 + 1).astype(np.uint32)
PLACES = _random.integers(0, 1 << 63, PASSAGE).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def keys(text: str | None) -> np.ndarray:
    """The keys of a text as signed longs; texts without words have the same."""
    lower = (text or "").lower()
    words = lower.split() if lower.isascii() else WORD.findall(lower)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, (w.encode("utf-8", "surrogatepass") for w in words)), np.uint64, len(words))
    run = min(PASSAGE, len(hashes))
    passages = np.zeros(len(hashes) - run + 1, np.uint64)
    for k in range(run):
        passages += hashes[k:k + len(passages)] * PLACES[k]
    passages = (passages >> np.uint64(32)).astype(np.uint32)
    first = np.full(KEYS * CHOICES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(passages), BLOCK):
        np.minimum(first, (passages[k:k + BLOCK] * FACTORS).min(1), out=first)
    return np.array([xxhash.xxh64_intdigest(row.tobytes(), k) for k, row in enumerate(first.reshape(KEYS, CHOICES))], np.uint64).view(np.int64)


def grouped(docs: DataFrame) -> DataFrame:
    """`docs` with a number of each row's group of copies, `copies`, in place of its `text`.

    The number is never null and the same for all texts that links connect.
    Other columns are kept as they are; ids may be repeated or missing.
    """

    @F.pandas_udf("array<long>")
    def keys_of(texts: pd.Series) -> pd.Series:
        return pd.Series([keys(t) for t in texts], dtype=object)

    others = [c for c in docs.columns if c != "text"]
    marked = stored(docs.select(*others, keys_of("text").alias("copy_keys")).withColumn("copy_node", F.xxhash64("copy_keys")))
    keyed = stored(marked.select("copy_node", "copy_keys").distinct().select(F.col("copy_node").alias("a"), F.explode("copy_keys").alias("copy_key")))
    shared = stored(keyed.groupBy("copy_key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").select("copy_key", "b"))
    found = stored(connected_components(keyed.join(shared, "copy_key").select("a", "b")))
    return marked.join(found, F.col("copy_node") == F.col("node"), "left").select(*others, F.coalesce("component", "copy_node").alias("copies"))
