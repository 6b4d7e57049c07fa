"""What corpus filters do together: how much each one removes, in every order of applying them.

The texts are read for the flags of each document and once more for exact
copies. A counting Bloom filter over all texts' hashes comes first: a text with
a counter of its own occurs once. Only the others are shuffled and compared in
full. Everything after that works on counts of documents by set of flags.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored

#: Counters in a block of the sketch (the bits of a long), and counters for each text.
COUNTERS, SPARE = 64, 16
#: Most blocks of a sketch, which bounds what is broadcast to about 100 MB. Beyond 17 million texts
#: the counters fill up: fewer texts are cleared and more are compared in full, with the same result.
MOST_BLOCKS = 1 << 22


def _hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _placed(rows: DataFrame, blocks: int) -> DataFrame:
    """The block of each hash in the sketch and its two counters there."""
    h = F.col("text_hash")
    return rows.withColumns({"block": F.pmod(F.shiftright(h, 12), F.lit(blocks)).cast("int"), "one": h.bitwiseAND(63).cast("int"), "two": F.shiftright(h, 6).bitwiseAND(63).cast("int")})


def repeat_sketch(hashes: DataFrame, blocks: int) -> DataFrame:
    """(block, shared) from `hashes` (text_hash long): a bit for every counter that counted more than one text."""
    counters = _placed(hashes, blocks).select("block", F.explode(F.array_distinct(F.array("one", "two"))).alias("counter"))
    shared = counters.groupBy("block", "counter").count().where(F.col("count") > 1)
    return shared.groupBy("block").agg(F.expr("bit_or(shiftleft(1L, counter))").alias("shared"))


def maybe_repeated(sketch: DataFrame, blocks: int, rows: DataFrame) -> DataFrame:
    """The rows with `repeats`: whether their text may occur again. Where it is false, the text is certain to be unique."""
    both = F.expr("shiftright(shared, one) & shiftright(shared, two) & 1L") == 1
    return _placed(rows, blocks).join(F.broadcast(sketch), "block", "left").select(*rows.columns, F.coalesce(both, F.lit(False)).alias("repeats"))


def flagged(docs: DataFrame, filters: dict[str, Column], part: Column) -> DataFrame:
    """(doc_id, part, flags) of every document; bit k of the flags is set if it fails filter k.

    The last bit, after those of `filters`, tells whether a smaller id has the
    same text. A row without an id has no smaller one and isn't one itself.
    """
    flags = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << k) for k, fails in enumerate(filters.values())), F.lit(0))
    facts = stored(docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), _hash(F.col("text")).alias("text_hash"), flags.alias("flags")))
    blocks = min(MOST_BLOCKS, max(1, facts.count() * SPARE // COUNTERS))
    sketch = stored(repeat_sketch(facts.select("text_hash"), blocks))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _hash(F.col("text")).alias("text_hash"))
    # One row for every different text that may be repeated: the id that keeps it.
    kept = maybe_repeated(sketch, blocks, texts).where("repeats").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    kept = kept.select("doc_id", _hash(F.col("text")).alias("text_hash"), F.lit(True).alias("keeps")).distinct()
    marked = maybe_repeated(sketch, blocks, facts).join(kept, ["doc_id", "text_hash"], "left")
    later = F.col("repeats") & F.col("keeps").isNull() & F.col("doc_id").isNotNull()
    return marked.select("doc_id", "part", F.col("flags").bitwiseOR(later.cast("int") * (1 << len(filters))).alias("flags"))


def _steps(names: str) -> str:
    """Each step of each order as JSON: the filter's bit and those of the filters before it."""
    bit = {name: 1 << k for k, name in enumerate(names)}
    return json.dumps([
        {"filter_order": "".join(order), "step": k + 1, "own": bit[name], "before": sum(bit[x] for x in order[:k])}
        for order in permutations(names) for k, name in enumerate(order)
    ])


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: Column, copies: str = "E") -> DataFrame:
    """One row per part, order of the filters and step, with what the step removes.

    `docs` has doc_id, text and the columns that the filters use; `filters` maps
    a letter to the condition on which a document fails. `copies` is the letter
    of one more filter, for texts that a smaller id has too. `labels` has doc_id,
    quality and toxic (0 or 1; a document labelled twice counts as 1 if either does).

    kept: left after the step. removed: removed by it, good_lost and toxic_lost
    of them labelled good or toxic. redundant: fail the filter but were removed
    before. unique_fails: fail no other filter. shapley: removed by the filter,
    summed over all orders. An empty table has no parts and gives no rows.
    """
    names = "".join([*filters, copies])
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    rows = flagged(docs, filters, part).join(marks, "doc_id", "left")
    counts = rows.groupBy("part", "flags").agg(
        F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("flags", "n", "good", "toxic")).alias("sets"))
    steps = F.from_json(F.lit(_steps(names)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    own, before = F.col("own"), F.col("before")

    def total(chosen, value=lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", chosen), F.lit(0).cast("long"), lambda n, s: n + value(s))

    def removed(s: Column) -> Column:
        return (s["flags"].bitwiseAND(own) != 0) & (s["flags"].bitwiseAND(before) == 0)

    # Of the filters that a document fails, each comes first in the same number of orders.
    orders = F.lit(factorial(len(names)))
    return parts.select("part", "sets", F.inline(steps)).select(
        "part", "filter_order", "step",
        total(lambda s: s["flags"].bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda s: (s["flags"].bitwiseAND(own) != 0) & (s["flags"].bitwiseAND(before) != 0)).alias("redundant"),
        total(lambda s: s["flags"] == own).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"),
        total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        total(lambda s: s["flags"].bitwiseAND(own) != 0, lambda s: (s["n"] * orders / F.bit_count(s["flags"])).cast("long")).alias("shapley"),
    )
