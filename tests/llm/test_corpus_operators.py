"""Corpus operators on small tables with odd rows, against plain versions of their results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pregao.llm import neighbours, packing, private_data, quality, queries, simhash, subwords, tool_chats, toxicity, vectors
from pregao.llm.components import connected_components

# All texts in this file are made up for the tests.
DOCS = "doc_id long, text string, lang string, source string, component_id long, fp string"


def documents(spark, rows):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", s, 7, "x") for i, t, s in rows], DOCS)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 3), (50, 1), (50, 2), (2, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == dict.fromkeys(range(20, 41), 20) | dict.fromkeys(range(100, 130), 100) | {1: 1, 2: 1, 50: 1}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowded", [2, 256])
def test_fingerprint_groups_equal_comparing_all(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 12)
    values = sorted({int(b) ^ sum(1 << int(x) for x in rng.choice(63, rng.integers(0, 5), replace=False)) for b in base for _ in range(25)})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"))
    found = dict(map(tuple, connected_components(links).collect()))
    top = {v: v for v in values}
    for _ in range(len(values)):
        new = {v: min(top[w] for w in values if (v ^ w).bit_count() <= 2) for v in values}
        if new == top:
            break
        top = new
    assert {v: found.get(v, v) for v in values} == top


def test_near_duplicate_texts(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(9, text, "a"), (4, text.upper(), "b"), (5, None, "a"), (6, " ", "a"), (7, "other words entirely", "a"), (7, "other words entirely", "a")]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(4, 4), (5, 5), (6, 5), (7, 7), (7, 7), (9, 4)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(6, 16))
    rows = [(i, (base[i % 6] + rng.normal(size=16) * 0.02).tolist()) for i in range(90)]
    rows += [(90, rows[0][1]), (91, None), (92, [0.0] * 16), (93, [float("nan")] * 16), (94, [None] + [1.0] * 15), (95, [1.0, 2.0])]
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.999999).collect()}
    usable = [(i, np.array(v)) for i, v in rows if i <= 90]
    for i, v in usable:
        linked = [j for j, w in usable if j != i and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.95]
        assert found[i].n_links == len(linked) and found[i].component_id == min([i, *linked])
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(91, 96)) and len(found) == 96
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_nearest_neighbours_reach_their_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 400)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1000, 24)) * rng.uniform(0.5, 2, (1000, 1))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1020, [0.0] * 24)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 1000, 20):
        scores = points @ points[q]
        scores[q] = -np.inf
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11)) and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.argsort(-scores)[:10].tolist()))
    assert hits / 500 >= 0.9 and len(found) == 500
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_repeated_rows_take_one_place_among_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(60, 8))
    once = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = [sorted(map(tuple, neighbours.nearest(rows, F.col("vec_id") % 20 == 0, 5).collect())) for rows in (once, once.union(once).union(once))]
    assert found[0] == found[1] and len(found[0]) == 15


def test_packing_keeps_every_piece(spark):
    rows = [(1, "x" * 25, "a"), (2, None, "a"), (3, "", None), (4, "abc", "b"), (4, "abc", "b"), (None, "z", "b")]
    docs = documents(spark, rows).withColumn("length", F.length("text")).withColumn("copies", F.col("text"))
    plan = packing.pack(docs, 10).toPandas()
    assert sorted(plan.length) == [0, 0, 1, 3, 3, 5, 10, 10] and (plan.groupby("bin_id").length.sum() <= 10).all()
    assert packing.pack(docs.limit(0), 10).count() == 0
    once = documents(spark, [(1, "é\n😀 " * 6 + "end", "a"), (2, None, "a"), (3, "abcdefghij", None), (None, "z", "b")])
    texts = packing.sequences(once, packing.pack(once.withColumn("length", F.length("text")).withColumn("copies", F.col("text")), 10), 10).orderBy("start").collect()
    assert {i: "".join(r.text for r in texts if r.doc_id == i) for i in (1, 2, 3, None)} == {r.doc_id: r.text or "" for r in once.collect()}
    assert all(len(r.text) == r.length for r in texts) and len(texts) == 6


def test_near_copies_of_other_sources_are_packed_apart(spark):
    words = [f"word{i}" for i in range(300)]
    edited = words[:100] + ["new"] + words[101:200] + ["other"] + words[201:]
    rows = [(1, " ".join(words), "a"), (2, " ".join(edited), "b"), (None, " ".join(edited).upper(), "c"), (4, "unlike the others", "d"), (4, "unlike the others", "e"), (5, None, "f")]
    found = queries.packable(documents(spark, rows)).toPandas().set_index("source").copies
    assert found.a == found.b == found.c and found.d == found.e and found.nunique() == 3
    plan = packing.pack(queries.packable(documents(spark, rows)), 8192).toPandas()
    assert len(plan) == 6 and plan[plan.length > 100].bin_id.nunique() == 3
    assert queries.packable(documents(spark, [])).count() == 0


def labelled(spark):
    """Good texts are sentences, bad ones shout; toxic ones hold a made-up insult."""
    rng = np.random.default_rng(6)
    words = ["river", "stone", "light", "garden", "window", "paper", "winter", "yellow", "music", "silver"]
    rows, marks = [], []
    for i in range(300):
        text, toxic, good = " ".join(rng.choice(words, 30)).capitalize() + ".", i % 5 == 0, i % 4 > 0
        text = text.replace("river", "zorgblat", 1) if toxic and "river" in text else text + " zorgblats" * toxic
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "a"))
        marks.append((i, int(good), int(toxic)))
    return documents(spark, rows + [(300, None, "a"), (301, "", "a")]), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")


def test_scores_on_held_out_labels(spark):
    docs, labels = labelled(spark)
    train = labels.where("doc_id % 3 > 0")
    good, toxic = quality.fit(docs, train), toxicity.fit(docs, train)
    scored = docs.join(labels, "doc_id", "left").select("doc_id", "quality", "toxic", "text", good.score(F.col("text")).alias("q"), toxic.score(F.col("text")).alias("t"), toxic.offsets(F.col("text")).alias("at")).toPandas()
    assert scored.q.between(0, 1).all() and scored.t.between(0, 1).all()
    held = scored[(scored.doc_id % 3 == 0) & (scored.doc_id < 300)]
    assert ((held.q >= 0.7) == (held.quality == 1)).mean() > 0.95 and ((held.t >= 0.7) == (held.toxic == 1)).mean() > 0.95
    hit = held[held.toxic == 1].iloc[0]
    assert hit.text[hit["at"][0]["start"]:hit["at"][0]["end"]].lower().startswith("zorgblat")


def test_scores_without_labels(spark):
    docs, labels = labelled(spark)
    none = labels.limit(0)
    scores = docs.select(quality.fit(docs, none).score(F.col("text")).alias("q"), toxicity.fit(docs, none).score(F.col("text")).alias("t")).distinct().collect()
    assert [tuple(r) for r in scores] == [(0.5, 0.5)]


def test_private_data_columns(spark):
    docs = documents(spark, [(1, "me@example.org", "a"), (2, None, "a"), (3, "", "a")])
    found = docs.select("doc_id", private_data.find_spans(F.col("text")).alias("s"), private_data.mask(F.col("text")).alias("m")).orderBy("doc_id").collect()
    assert [([tuple(s) for s in r.s], r.m) for r in found] == [([("email", 0, 14)], "[EMAIL]"), ([], None), ([], "")]


def test_tool_calls_follow_what_they_use(spark):
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, None, None)], "conv_id long, turn int, role string, text string")
    calls = [(1, 1, "b", "find", '{"q":"$result:a"}'), (1, 1, "a", "find", '{"q":"x"}'), (1, 2, "c", "find", '{"q":"$result:d"}'), (1, 2, "d", "find", '{"q":"$result:c"}'), (1, 3, None, "lost", None)]
    results = [(1, 2, "a", "1"), (1, 3, "a", "2"), (1, 2, "b", None), (1, 2, "e", "?")]
    found = tool_chats.link(
        messages, spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn int, call_id string, text string"),
        spark.createDataFrame([("find", '{"type":"object","required":["q"]}')], "name string, schema string"),
    ).orderBy("turn", "step", "call_id", "part").collect()
    assert len(found) == 11
    first = sorted((r.call_id, r.step, r.part, r.problem or "") for r in found if r.turn == 1)
    assert first == [("a", 0, 0, ""), ("a", 0, 1, ""), ("a", 0, 1, "repeated result"), ("b", 1, 0, ""), ("b", 1, 1, "")]
    assert {r.call_id: r.problem for r in found if r.turn > 1} == {"c": "circle of uses", "d": "circle of uses", "e": "no call", None: "arguments are not a JSON object"}


def test_encoded_texts_come_back(spark):
    import os

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    vocabulary = subwords.Vocabulary.load()
    rows = [(1, "The quick  fox\n中文 😀 " * 30, "a"), (2, None, "a"), (3, "", "a"), (4, " x", "a"), (5, "y" * 400, "a")]
    encoded = subwords.encode(documents(spark, rows), vocabulary, chunk=100)
    found = subwords.decode(encoded, vocabulary).orderBy("doc_id", "chunk").collect()
    assert {i: "".join(r.text for r in found if r.doc_id == i) for i in range(1, 6)} == {i: t or "" for i, t, _ in rows}
    assert all(r.restored for r in encoded.collect())
    assert [r.restored for r in subwords.encode(documents(spark, [(1, "a▁b", "a")]), vocabulary).collect()] == [False]
    # Rows without an id and with the same one keep their long texts.
    odd = subwords.encode(documents(spark, [(None, "z" * 250, "a"), (7, "v" * 250, "a"), (7, "w" * 250, "a")]), vocabulary, chunk=100)
    pieces = [(r.doc_id, r.chunk, r.text) for r in subwords.decode(odd, vocabulary).collect()]
    assert len(pieces) == 9
    assert [sum(t.count(c) for i, _, t in pieces if i == doc) for doc, c in [(None, "z"), (7, "v"), (7, "w")]] == [250] * 3
