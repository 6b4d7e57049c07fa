"""Near-duplicate vectors: random-hyperplane hashing, exact cosines, connected groups."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.components import connected_components
from pregao.llm.tables import stored

#: Vectors compared with each other at once; larger buckets are dealt out as pairs of blocks of this size.
BLOCK = 512
SEED = 11


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def tables_needed(cosine: float, bits: int, recall: float) -> int:
    """Hash tables of so many bits that together find a pair of that cosine with this probability."""
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


@lru_cache(8)
def _planes(dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng([SEED, dimensions]).normal(size=(dimensions, count))


def groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of equal keys in sorted batches, each whole, wherever the batches were cut."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.concatenate(([0], np.nonzero((values[1:] != values[:-1]).any(1))[0] + 1))
        for a, b in zip(cuts, cuts[1:]):
            yield batch.iloc[a:b]
        rest = batch.iloc[cuts[-1]:]
    if rest is not None:
        yield rest


def near_duplicates(rows: DataFrame, cosine: float = 0.95, recall: float = 0.995) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of `rows` (vec_id long, embedding array of numbers).

    Two vectors of the same length are linked if their cosine, in double
    precision, reaches the threshold and they share a bucket of some hash
    table, which a pair right at the threshold does with probability
    `recall`. Equal vectors are compared once and always linked. n_links
    counts the other rows linked directly; component_id is the smallest vec_id
    reachable. Vectors without a direction have no links.
    """
    vector = F.col("embedding").cast("array<double>")
    given = stored(rows.select("vec_id", F.when(usable(vector), vector).alias("v")))
    classes = stored(given.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    bits = max(8, round(math.log2(max(1, classes.count()) / 16)))
    tables = tables_needed(cosine, bits, recall)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch.v.map(len)):
                signs = (np.stack(part.v) @ _planes(size, bits * tables) > 0).reshape(len(part), tables, bits)
                codes = (signs << np.arange(bits)).sum(2)
                yield pd.DataFrame({
                    "dimensions": np.full(len(part) * tables, size, "int32"), "hash_table": np.tile(np.arange(tables, dtype="int32"), len(part)),
                    "code": codes.ravel(), "rep": part.rep.repeat(tables).to_numpy(),
                })

    bucket = ["dimensions", "hash_table", "code"]
    coded = stored(classes.select("rep", "v").mapInPandas(hashed, "dimensions int, hash_table int, code long, rep long"))
    sizes = stored(coded.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    mine = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = (
        coded.join(sizes, bucket).withColumn("mine", mine)
        .select(*bucket, "rep", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(*bucket, "rep", "mine", F.least("mine", "other").alias("first"), F.greatest("mine", "other").alias("second"))
    )
    dealt = stored(dealt)
    cell = [*bucket, "first", "second"]
    compared = dealt.join(classes, "rep").repartition(*cell).sortWithinPartitions(*cell)

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in groups(batches, cell):
            v = np.stack(part.v)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            near = np.triu(v @ v.T >= cosine, 1)
            block = part.mine.to_numpy()
            if part["first"].iat[0] != part["second"].iat[0]:
                near &= block[:, None] != block
            a, b = np.nonzero(near)
            if not len(a):
                continue
            # A pair counts only in the first table whose bucket it shares.
            table = int(part.hash_table.iat[0])
            earlier = np.zeros(len(a), bool)
            if table:
                signs = (np.stack(part.v) @ _planes(v.shape[1], bits * tables)[:, :bits * table] > 0).reshape(len(v), table, bits)
                codes = (signs << np.arange(bits)).sum(2)
                for k in range(0, len(a), 100_000):
                    earlier[k:k + 100_000] = (codes[a[k:k + 100_000]] == codes[b[k:k + 100_000]]).any(1)
            copies, links = part.copies.to_numpy(), np.zeros(len(v), np.int64)
            np.add.at(links, a[~earlier], copies[b[~earlier]])
            np.add.at(links, b[~earlier], copies[a[~earlier]])
            rep, top = part.rep.to_numpy(), part.rep.to_numpy().copy()
            while True:
                before = top.copy()
                np.minimum.at(top, a, before[b])
                np.minimum.at(top, b, before[a])
                if (top == before).all():
                    break
            hit = np.union1d(a, b)
            yield pd.DataFrame({"rep": rep[hit], "top": top[hit], "links": links[hit]})

    found = stored(compared.mapInPandas(linked, "rep long, top long, links long"))
    joined = connected_components(found.select(F.col("rep").alias("a"), F.col("top").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (
        classes.join(counts, "rep", "left").join(joined, F.col("rep") == F.col("node"), "left")
        .select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    result = given.join(stored(known), "v", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
