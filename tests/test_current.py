"""Questions about current contracts on a few made-up rows, with results worked out by hand."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pregao.functions.text import accented_words, words, words_starting_like
from pregao.plans import current
from pregao.plans.silver import silver_with_lineage
from tests.rows import raw_frame, record


def _silver(spark, rows):
    return silver_with_lineage(raw_frame(spark, [record(mes, 1, i, **fields) for i, (mes, fields) in enumerate(rows)]))


def _contract(id, value, supplier=None, name=None, **more):
    return dict(numeroControlePNCP=id, valorGlobal=value, niFornecedor=supplier, nomeRazaoSocialFornecedor=name, tipoPessoa="PJ", **more)


def test_branches_and_spellings_of_a_company_come_together(spark):
    silver = _silver(spark, [
        ("2024_01", _contract("A", "10", "12345678000100", "Old Ltda")),
        ("2024_02", _contract("A", "20.005", "12.345.678/0001-00", "New Ltda")),
        ("2024_01", _contract("B", "5", "12345678000281", "Éra Ltda")),
        ("2024_01", _contract("C", "-5", "12345678000281", None)),
        ("2024_01", _contract("D", "1", "ab345678000281", None)),
        ("2024_01", _contract("E", "7", "12345678901", "A person")),
        ("2024_01", _contract("F", "7", None, "Nobody")),
    ])
    found = {r[0]: tuple(r)[1:] for r in current.supplier_groups(silver).collect()}
    assert found == {
        "12345678": ("New Ltda", ["New Ltda", "Éra Ltda"], 2, 2, Decimal("25.01")),
        "AB345678": (None, [], 1, 1, Decimal("1.00")),
    }


def test_values_are_spread_over_the_days_of_validity(spark):
    def valid(a, b):
        return {"dataVigenciaInicio": a, "dataVigenciaFim": b}

    silver = _silver(spark, [
        ("2024_01", _contract("A", "999", **valid("2024-01-01", "2024-12-31"))),
        ("2024_03", _contract("A", "40", **valid("2024-01-31", "2024-03-10"))),
        ("2024_03", _contract("B", "7", **valid("2024-02-29", "2024-02-29"))),
        ("2024_03", _contract("C", "8", **valid("2024-02-29", "2024-02-28"))),
        ("2024_03", _contract("D", "9", **valid(None, "2024-02-28"))),
        ("2024_03", _contract("E", "0", **valid("2024-02-29", "2024-02-29"))),
    ])
    rows = current.commitment_schedule(silver).collect()
    assert {r.mes: (r.contratos, round(r.valor, 9)) for r in rows} == {"202401": (1, 1.0), "202402": (2, 36.0), "202403": (1, 10.0), None: (2, 17.0)}


TEXTS = [("A", "Oxigênio medicinal"), ("B", "OXIGÊNIO, oxigenio e mais"), ("C", None), ("D", "mesas"), ("E", "oxigênio medicinal")]


def test_descriptions_are_ranked_by_their_words(spark):
    silver = _silver(spark, [("2024_01", _contract("D", "1", objetoContrato="oxigenio"))] + [("2024_02", _contract(i, "1", objetoContrato=t)) for i, t in TEXTS])
    found = current.object_search(silver, "Medicinal OXIGÊNIO medicinal", 3).collect()
    mean = 9 / 5

    def score(f, having, length):
        return math.log(1 + (5 - having + 0.5) / (having + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)

    both = round(score(1, 3, 2) + score(1, 2, 2), 6)
    assert [(r.ranking, r.id, r.pontos) for r in found] == [(1, "A", both), (2, "E", both), (3, "B", round(score(2, 3, 4), 6))]
    assert [r.id for r in current.object_search(silver, "oxigenio", 1).collect()] == ["B"]
    assert current.object_search(silver, " -- ").collect() == []
    assert current.object_search(silver.where("false")).collect() == []
    with pytest.raises(ValueError):
        current.object_search(silver, "mesa", 0)


def test_words_that_start_like_a_term_are_those_of_the_whole_text(spark):
    texts = ["Oxigênio, OXIGÊNIO e óleo", " ́ombro ó́x-2ª via", "İlha ônibus ́", "", None]
    found = accented_words(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        words(F.col("t")).alias("all"), F.size(found).alias("n"), words_starting_like(found, ["oxigenio", "2"]).alias("like")
    ).collect()
    assert [(r.n, r.like) for r in rows] == [(len(r.all), [w for w in r.all if w[0] in "o2"]) for r in rows]
    assert rows[0].like == ["oxigenio", "oxigenio", "oleo"]
