"""Near-duplicate texts by SimHash fingerprints, found with Golay-code keys.

A fingerprint has 64 bits, cut into three segments. Two fingerprints that
differ in at most two bits agree in one whole segment, and differ in at most
two bits of the next. The binary Golay code maps a segment to the codewords
within four bits of it, one or six of them; segments at most two bits apart
always share one. A segment's value with a codeword of the next is therefore
a key that both fingerprints have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.llm.components import connected_components
from pregao.llm.tables import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SEED = 42
BLOCK = 1 << 16
#: Bit ranges of the three segments; each fits the code's 23 bits.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
GENERATOR = 0b110001110101
MAX_BITS = 2
#: A key held by more fingerprints than this is handled through one-bit neighbours instead of pairs.
CROWDED = 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    raw = [w.encode("utf-8", "surrogatepass") for w in words]
    joined = b" ".join(raw)
    ends = np.cumsum([len(w) + 1 for w in raw]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(shingle, len(raw)) - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(last), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + BLOCK], last[k:k + BLOCK])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text, shingle: int = 3):
    """Column of fingerprints as signed longs."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the code's generator."""
    for bit in range(22, 10, -1):
        values = np.where(values >> bit & 1, values ^ (GENERATOR << (bit - 11)), values)
    return values


@lru_cache(1)
def _errors() -> np.ndarray:
    """For each remainder, the one or six error patterns of at most four bits that leave it, padded with -1."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    left, table, filled = _remainder(patterns), np.full((2048, 6), -1), np.zeros(2048, int)
    for pattern, r in zip(patterns, left):
        table[r, filled[r]] = pattern
        filled[r] += 1
    # Patterns of up to two bits have the remainder to themselves; the others come in sixes.
    return table


def codewords(segments: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit value, (n, 6), padded with -1."""
    errors = _errors()[_remainder(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys: all keys of each unsigned 64-bit fingerprint."""
    cut = [((fingerprints >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    where, found = [], []
    for k in range(3):
        near = codewords(cut[(k + 1) % 3])
        row, column = np.nonzero(near >= 0)
        where.append(row)
        found.append((k << 40) | (cut[k][row] << 12) | near[row, column])
    return np.concatenate(where), np.concatenate(found)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fps = batch.fp.to_numpy(np.int64)
        where, found = keys(fps.view(np.uint64))
        yield pd.DataFrame({"key": found, "fp": fps[where]})


def _one_bit_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    flips = np.concatenate(([0], np.uint64(1) << np.arange(64, dtype=np.uint64))).astype(np.uint64)
    for batch in batches:
        fps = batch.fp.to_numpy(np.int64)
        yield pd.DataFrame({"middle": (fps.view(np.uint64)[:, None] ^ flips).view(np.int64).ravel(), "fp": np.repeat(fps, 65)})


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints of `fp` (distinct longs) at most two bits apart.

    Keys that many fingerprints share are not paired up. Two fingerprints at
    most two bits apart both lie within one bit of some value, and at most 65
    fingerprints do so for each value; linking those to their smallest
    connects the same fingerprints with far fewer links.
    """
    keyed = stored(fingerprints.mapInPandas(_keyed, "key long, fp long"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"))
    crowded = stored(sizes.where(F.col("n") > CROWDED).select("key"))
    shared = stored(sizes.where((F.col("n") > 1) & (F.col("n") <= CROWDED)).select("key"))
    left = stored(keyed.join(shared, "key"))
    right = left.select("key", F.col("fp").alias("other"))
    pairs = left.join(right, (left.key == right.key) & (left.fp < right.other) & (F.bit_count(left.fp.bitwiseXOR(right.other)) <= MAX_BITS))
    links = pairs.select(F.col("fp").alias("a"), F.col("other").alias("b"))
    members = keyed.join(crowded, "key", "left_semi").select("fp").distinct()
    near = members.mapInPandas(_one_bit_neighbours, "middle long, fp long")
    groups = near.groupBy("middle").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    hubs = groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b")
    return links.union(hubs)


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp long, component_id) for every row of `docs` (doc_id, text).

    Texts whose fingerprints differ in at most two bits are linked;
    component_id is the smallest doc_id reachable by links, the row's own
    included. A null text counts as empty; texts without words have
    fingerprint 0 and link like any other. Repeated ids give repeated rows, and
    rows with a null id take part but never name a component (one that has
    only such rows has a null component_id).
    """
    marked = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")))
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    joined = connected_components(fingerprint_links(distinct.select("fp")))
    grouped = distinct.join(joined, distinct.fp == joined.node, "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    grouped = stored(grouped)
    smallest = stored(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = stored(grouped.select("fp", "component").join(smallest, "component").select("fp", "component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")
