"""Queries over a few made-up contracts whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from pregao.plans import analytics as A
from pregao.plans import profiling as P
from pregao.plans.silver import silver_contracts
from pregao.plans.star import Star
from tests.rows import raw_frame, record

FACT = (
    "id_contrato long, orgao_entidade_id string, cnpj_contratada string, id_modalidade int, data_assinatura date, "
    "valor_inicial decimal(18,2), valor_global decimal(18,2), ano_mes_coleta string"
)
HEALTH, SCHOOL, UNKNOWN = "11111111000111", "11111111000222", "99999999000199"
DAY = dt.date(2024, 5, 2)


def _star(spark, facts):
    rows = [(i, b, s, t, d, None if vi is None else Decimal(vi), Decimal(v), m) for i, (b, s, t, d, vi, v, m) in enumerate(facts, 1)]
    return Star(
        fact=spark.createDataFrame(rows, FACT),
        types=spark.createDataFrame([(1, "Empenho"), (2, "Contrato"), (3, "Contrato")], "id_modalidade int, nome_modalidade string"),
        statuses=None,
        buyers=spark.createDataFrame(
            [(HEALTH, "Secretaria", "U1", "Saúde"), (SCHOOL, "Secretaria", None, None)],
            "orgao_entidade_id string, nome_orgao string, codigo_unidade string, nome_unidade string",
        ),
        suppliers=spark.createDataFrame([("A", "Alfa"), ("B", "Beta")], "cnpj_contratada string, nome_contratada string"),
        calendar=None,
    )


@pytest.fixture(scope="module")
def star(spark):
    return _star(spark, [
        (HEALTH, "A", 1, DAY, "100", "150", "202405"),  # +50 %
        (HEALTH, "A", 1, DAY, "200", "100", "202405"),  # -50 %
        (HEALTH, "B", 2, DAY, "100", "110", "202405"),  # +10 %
        (SCHOOL, "A", 3, DAY, "0", "3000000000.01", "202405"),  # no initial value to compare with
        (SCHOOL, None, 9, DAY, None, "40", "202406"),  # type without a name
        (UNKNOWN, "B", 2, None, "1", "3000049999.99", "202406"),  # not dated
        (UNKNOWN, "B", 2, DAY, "1", "0", "202406"),  # no value
        (None, "B", 2, dt.date(2023, 1, 1), "3", "4", "202406"),
    ])


def test_top_buyers_by_rounded_billions_then_id(star):
    assert [tuple(r) for r in A.top_buyers(star).collect()] == [
        # 3.00004999999 and 3.00000000005 billion both round to 3.0000, so the smaller id comes first.
        ("Secretaria", "", 2, 3.0, 1500000020.01),
        (UNKNOWN, "", 1, 3.0, 3000049999.99),
        ("Secretaria", "Saúde", 3, 0.0, 120.0),
        (None, "", 1, 0.0, 4.0),
    ]
    assert A.top_buyers(star, 1).count() == 1


def test_amendments_merge_types_of_one_name(star):
    assert [tuple(r) for r in A.amendments(star).collect()] == [
        (2023, "Contrato", 1, 1, 33.33),
        (2024, "Contrato", 2, 1, 10.0),
        (2024, "Empenho", 2, 1, 0.0),
        (2024, "Não informado", 1, 0, None),
    ]


def test_roots_of_buyers_of_one_name_are_added_up(star):
    assert [tuple(r) for r in A.buyer_root_concentration(star).collect()] == [("11111111", "Secretaria", 5, 3.0, 2)]


def test_split_contracts_count_buyers_of_one_name_together(spark):
    many = [(b, "A", 1, DAY, None, "10.10", "202405") for b in (HEALTH, SCHOOL, SCHOOL)]
    others = [
        (HEALTH, "A", 1, DAY, None, "5", "202406"), (HEALTH, "A", 1, DAY, None, "0", "202406"),  # one has no value
        (HEALTH, None, 1, DAY, None, "5", "202405"), (HEALTH, None, 1, DAY, None, "5", "202405"),  # no company
        (UNKNOWN, "Z", 1, DAY, None, "1", "202405"), (UNKNOWN, "Z", 1, DAY, None, "2", "202405"),  # no names
    ]
    found = A.contract_splitting(_star(spark, many + others), 2).collect()
    assert [tuple(r) for r in found] == [
        ("A", "Alfa", "Secretaria", "202405", 3, Decimal("30.30")),
        ("Z", None, None, "202405", 2, Decimal("3.00")),
    ]


@pytest.fixture(scope="module")
def silver(spark):
    dates = ["2024-01-05", "2020-12-31", None, "2024-02-01"]
    return silver_contracts(raw_frame(spark, [
        record(posicao=i, numeroControlePNCP=f"C{i}", valorGlobal="0" if i == 3 else "10", dataAssinatura=d, processo="P" if i else " ",
               numeroContratoEmpenho="7", objetoContrato="x") for i, d in enumerate(dates)
    ])).cache()


def test_column_types_of_silver(silver):
    found = {r.coluna: (r.posicao, r.tipo) for r in P.column_types(silver).collect()}
    assert sorted(p for p, _ in found.values()) == list(range(1, 28))
    assert {t for _, t in found.values()} == {"string", "bigint", "double", "timestamp_ntz"}
    assert found["id"][1] == "string" and found["valor_global"][1] == "double" and found["data_assinatura"][1] == "timestamp_ntz"
    assert found["ano_mes_coleta"] == (26, "string") and found["data_coleta"] == (27, "timestamp_ntz")


def test_quality_issues_are_graded_by_share(silver):
    found = {r.problema: (r.pct, r.nivel) for r in P.quality_issues(silver).collect()}
    assert found["data_assinatura"] == (25.0, "ALTO") and found["processo"] == (25.0, "ALTO")
    assert found["data_vigencia_fim"] == (100.0, "CRÍTICO")
    assert found[P.DATE_ISSUE] == (25.0, "ALTO") and "valor_global" not in found and "id" not in found


def test_quality_report_holds_every_section(silver):
    found = {(r.secao, r.item, r.metrica): r.valor for r in P.silver_quality_report(silver).collect()}
    assert {s for s, _, _ in found} == {"visao_geral", "tipos", "faltantes", "zeros", "estatisticas", "por_ano", "modalidades", "problemas"}
    assert found["visao_geral", "", "total_linhas"] == "4" and found["visao_geral", "", "descartadas"] == "1"
    assert found["tipos", "id", "tipo"] == "string" and found["problemas", "processo", "nivel"] == "ALTO"
    assert {i for s, i, _ in found if s == "por_ano"} == {"2020", "2024"}
