"""Filter audit, secrets and hard negatives on small tables with odd rows, against plain versions of their results."""

import hashlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pregao.llm import credentials, filter_audit, hard_negatives, queries

# All texts and credentials in this file are made up for the tests.
DOCS = "doc_id long, text string, source string, part string, flags int, n long"


def plain_audit(docs, labels):
    """The audit by applying every order of the filters to every document."""
    quality, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    fails = []
    for i, text, source in docs:
        text = text or ""
        words = text.encode().split()
        same = [j for j, t, _ in docs if (t or "") == text and j is not None]
        fails.append((i, source or "", {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": i is not None and min(same) < i,
        }))
    out, removed_by = {}, {}
    for part in {p for _, p, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in fails if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                every = [f for _, p, f in fails if p == part]
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(f[name] for _, f in gone), sum(f[name] and sum(f.values()) == 1 for f in every),
                    sum(i in quality for i, _ in removed), sum(i in toxic for i, _ in removed),
                ]
                gone += removed
                removed_by[part, name] = removed_by.get((part, name), 0) + len(removed)
    return {k: [*v, removed_by[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


@pytest.mark.parametrize("blocks", [1, 1 << 22])
def test_filter_audit_equals_applying_every_order(spark, monkeypatch, blocks):
    monkeypatch.setattr(filter_audit, "MOST_BLOCKS", blocks)
    long = " ".join(f"word{i}" for i in range(60))
    texts = [long, long, long + " #", "Short", "Short", None, "", " \t", "A B C", "a b " * 60, long.upper(), long + "\x1c", "é" * 19 + "Z", "é" * 20 + "Z"]
    docs = [(i, t, s) for i, (t, s) in enumerate(zip(texts * 2, ["web", "books", None, ""] * 7))] + [(None, long, "web"), (None, "only here", "web"), (3, "other text of id 3", "web"), (3, "Short", "web")]
    labels = [(0, 1, 0), (1, 1, 1), (4, None, 1), (None, 1, 1), (99, 1, 1), (20, 1, None)]
    given, filters = queries.document_filters(spark.createDataFrame([(i, t, s, "x", 9, 1) for i, t, s in docs], DOCS).repartition(3))
    found = filter_audit.audit(given, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filters, F.col("source"))
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in found.collect()} == plain_audit(docs, labels)
    assert filter_audit.audit(given.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filters, F.col("source")).count() == 0


RANKS = {w: k for k, w in enumerate(["the", "password", "dragon", "summer", "change", "monkey"], 1)}


def test_guessable_values_cost_less_than_random_ones():
    for easy in ("summer2024", "Dr4gonmonkey", "qwertyuiop", "aaaaaaaaaaaa", "31.12.1999", "changepassword", "abcdefgh1234"):
        assert credentials.guess_cost(easy, RANKS) < credentials.COSTLY, easy
    for hard in ("xK9vTq2LmZ", "p7#Wz!r4Qd", "0fj38xkq01mz"):
        assert credentials.guess_cost(hard, RANKS) >= credentials.COSTLY, hard
    assert credentials.guess_cost("", RANKS) == 0
    assert credentials.guess_cost("İ1é" * 3, RANKS) > credentials.COSTLY


def test_secret_spans():
    def found(text):
        return [(k, text[a:b]) for k, a, b in credentials.spans(text, RANKS)]

    assert found('x Token = "abcd1234"') == [("assign", 'Token = "abcd1234')]
    assert found("paſſword=abcd1234") == []
    assert found("api_key:short, APIKEY:longer-value") == [("assign", "APIKEY:longer-value"), ("credential", "longer-value")]
    assert found("AKIA" + "B" * 12 + " AKIA" + "B" * 11) == [("access", "AKIA" + "B" * 12)]
    assert found("0" * 31 + " " + "f" * 33 + "g") == [("hex", "f" * 33)]
    assert found("🙂 pwd: xK9vTq2LmZ.") == [("credential", "xK9vTq2LmZ")]
    assert found("the passphrase is xK9vTq2LmZ, the password is extraordinary") == [("credential", "xK9vTq2LmZ")]
    assert found("pwd: summer2024") == found("") == credentials.spans(None, RANKS) == []


def test_common_words_by_number_of_texts(spark):
    rows = [("The cat. the end",), ("the END of it",), ("THE cat's " + "x" * 30,), (None,), ("",)]
    docs = spark.createDataFrame(rows, "text string")
    assert credentials.common_words(docs, fewest=2) == {"the": 1, "cat": 2, "end": 3}
    assert credentials.common_words(docs, limit=1, fewest=1) == {"the": 1}
    assert credentials.common_words(docs) == {}


def test_secrets_of_documents_with_odd_rows(spark, tmp_path):
    rows = [(1, "token=xK9vTq2LmZ and pwd: xK9vTq2LmZ"), (2, None), (3, ""), (3, ""), (None, "secret: aaaaaaaaaaaa")]
    rows += [(4, "token=" * 20_000 + " " + "pwd: " + "xK9" * 50_000)]
    spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, spans string, found int").write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.document_secrets(spark, str(tmp_path)).collect()
    found = {r.doc_id: r for r in result}
    assert len(result) == len(rows)
    assert found[1].spans == "assign:0:16,credential:6:16,credential:26:36"
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 0, 0)
    assert found[1].base_sha256 == hashlib.sha256(b"assign:0:16").hexdigest()
    assert found[2].spans == found[3].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[None].n_assign == 1


def plain_negatives(rows, is_anchor):
    out = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, label, v in (r for r in rows if is_anchor(r[0])):
        best = lambda same: sorted((-score(v, w), i) for i, other, w in rows if i != a and (other == label) == same and len(w) == len(v))
        for top, positive in best(True)[:5]:
            window = [(s, i) for s, i in best(False) if 80 * -top <= 100 * -s <= 100 * -top]
            out |= {(a, positive, k, i, -top, -s) for k, (s, i) in enumerate(window[:5], 1)}
    return out


@pytest.mark.parametrize("block", [16, 8192])
def test_hard_negatives_equal_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "STRETCH", 1)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(0, 3)), (base[i % 4] + rng.normal(size=6) * 0.3).round(1).tolist()) for i in range(150)]
    rows += [(200, 1, [0.0] * 6), (201, 1, [-2.0] * 6), (202, 2, [1.0, 2.0]), (210, 1, [1.0, 2.1])]
    odd = [(300, None, rows[0][2]), (310, 1, None), (320, 1, [None] * 6), (330, 1, [float("nan")] * 6), (340, 1, [float("inf")] * 6), (350, 1, []), (None, 1, rows[0][2]), rows[3]]
    given = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, score int, v string")
    found = hard_negatives.mine(given, F.col("vec_id") % 10 == 0)
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == plain_negatives(whole, lambda i: i % 10 == 0)
    assert hard_negatives.mine(given.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    huge = spark.createDataFrame([(0, 1, [1e300] * 4), (1, 1, [1e300] * 4), (2, 2, [1e300] * 4)], "vec_id long, label int, embedding array<double>")
    assert [r.negative_id for r in hard_negatives.mine(huge, F.col("vec_id") == 0).collect()] == [2]
