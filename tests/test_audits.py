"""Audit questions on a few made-up contracts, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from pregao.plans import audits, validation
from pregao.plans.silver import silver_with_lineage
from pregao.plans.star import Star, fact_contracts
from pregao.session import new_run_dir
from pregao.sources.paged_api import HttpTransport, fetch
from tests.rows import raw_frame, record


def test_versions_list_what_changed(spark):
    rows = [
        record("2024_01", 1, 3, numeroControlePNCP="A", valorGlobal="1", objetoContrato="x"),
        record("2024_03", 1, 0, numeroControlePNCP="A", valorGlobal="2", objetoContrato="X"),
        record("2024_04", 1, 0, numeroControlePNCP="A", valorGlobal="2", objetoContrato="X"),
        record("2024_01", 2, 0, numeroControlePNCP="B", valorGlobal="5"), record("2024_01", 2, 1),
    ]
    found = audits.contract_versions(silver_with_lineage(raw_frame(spark, rows))).orderBy("id", "versao").collect()
    assert [tuple(r) for r in found] == [
        ("A", "202401", 1, 1.0, None, [], "202403", False),
        ("A", "202403", 2, 2.0, 1.0, ["valor_global", "objeto_contrato"], "202404", False),
        ("A", "202404", 3, 2.0, 2.0, [], None, True),
        ("B", "202401", 1, 5.0, None, [], None, True),
    ]


@pytest.fixture(scope="module")
def small_star(spark):
    values = [(i, f"c{i}", 1, None, Decimal(v), dt.date(2026, 4, 1), o) for i, (v, o) in enumerate([("100", "a")] * 9 + [("110", None), ("90000", "b"), ("0", "a")])]
    fact = spark.createDataFrame(values, "id_contrato long, id_contrato_pncp string, id_modalidade int, categoria_processo_id int, valor_global decimal(18,2), data_vigencia_fim date, orgao_entidade_id string")
    buyers = spark.createDataFrame([("a", "Órgão ' A")], "orgao_entidade_id string, nome_orgao string")
    empty = spark.createDataFrame([], "id int")
    return Star(fact=fact, types=empty, statuses=empty, buyers=buyers, suppliers=empty, calendar=empty)


def test_values_outside_the_fences_of_their_peers(small_star):
    found = audits.abnormal_values(small_star).orderBy("id_contrato").collect()
    assert [(r.id_contrato, r.lado, round(r.limite_inferior), round(r.limite_superior)) for r in found] == [(9, "alto", 100, 100), (10, "alto", 100, 100)]


def test_free_sql_binds_values_as_data(small_star):
    found = {r[0]: tuple(r)[1:] for r in audits.star_sql(small_star).collect()}
    assert found == {"a": ("Órgão ' A", 9, Decimal("900.00")), None: (None, 1, Decimal("110.00")), "b": (None, 1, Decimal("90000.00"))}
    text = "SELECT count(*) FROM dim_orgaos WHERE nome_orgao = :nome"
    assert [audits.star_sql(small_star, text, {"nome": n}).first()[0] for n in ("Órgão ' A", "' OR 1=1 --")] == [1, 0]
    with pytest.raises(Exception, match="UNBOUND"):
        audits.star_sql(small_star, text, {}).collect()


def test_pages_against_reported_totals(spark):
    answers = [("2024_01", 1, 1, None, None, None), ("2024_01", 1, 2, 200, 2, 502), ("2024_01", 2, 1, 200, 2, 502), ("2024_01", 3, 1, 503, None, None)]
    raw = raw_frame(spark, [record("2024_01", 2, k) for k in (0, 1, 1)] + [record("2024_01", 4, 0)])
    found = audits.page_collection_check(spark.createDataFrame(answers, "mes_coleta string, pagina int, tentativa int, http_status int, totalPaginas int, totalRegistros long"), raw)
    assert [tuple(r)[1:] for r in found.orderBy("pagina").collect()] == [
        (1, 2, 2, 502, 500, 0, "incompleta"), (2, 1, 2, 502, 2, 2, "completa"), (3, 1, None, None, None, 0, "sem_resposta"), (4, 0, None, None, None, 1, "sem_resposta"),
    ]


def test_requests_without_an_answer_are_repeated(monkeypatch):
    import urllib.request

    calls = []

    def refuse(*_, **__):
        calls.append(1)
        raise TimeoutError

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    assert fetch(HttpTransport({"url": "http://example.org"}), "2024_01", 1, attempts=3, backoff=0.0)[0] == 0 and len(calls) == 3


def test_each_record_is_accepted_or_set_aside_with_what_it_breaks(spark):
    fine = {"numeroControlePNCP": "A", "orgaoEntidade": {"cnpj": "1" * 14}, "valorGlobal": "1", "tipoPessoa": "PJ", "anoContrato": "2024"}
    rows = [
        record(posicao=0, **fine), record(posicao=0, **fine), record(posicao=1, numeroControlePncpCompra="B"), record(posicao=2),
        record(posicao=3, **fine | {"numeroControlePNCP": " ", "valorGlobal": "abc", "anoContrato": "20255", "tipoPessoa": "pj", "orgaoEntidade": {"cnpj": "12"}}),
    ]
    folder = new_run_dir(spark, "test-quarantine")
    found = validation.bronze_quarantine(raw_frame(spark, rows * 2), folder).orderBy("posicao").collect()
    assert [(r.posicao, r.numeroControlePNCP, r.regras) for r in found] == [
        (2, None, ["numeroControlePNCP"]), (3, " ", ["orgaoEntidade_cnpj", "valorGlobal", "tipoPessoa", "anoContrato"]),
    ]
    accepted, held = spark.read.parquet(f"{folder}/aceitos"), spark.read.parquet(f"{folder}/quarentena")
    assert sorted(r.posicao for r in accepted.collect()) == [0] * 4 + [1] * 2 and held.count() == 4
    assert accepted.columns == raw_frame(spark, rows).columns and held.columns == [*accepted.columns, "regras"]


def test_star_as_of_a_month_knows_nothing_of_later_ones(spark):
    def of(month, name):
        return record(month, 1, 0, numeroControlePNCP="A", tipoPessoa="PJ", niFornecedor="7", nomeRazaoSocialFornecedor=name, dataAssinatura="2040-01-0" + month[-1])

    silver = silver_with_lineage(raw_frame(spark, [of("2024_01", "Old"), of("2024_02", "Never loaded"), of("2024_03", "New")]))
    loads = spark.createDataFrame([("gold", "202401"), ("gold", "202401"), ("silver", "202402"), ("gold", "202403")], "camada string, ano_mes_coleta string")
    types = spark.createDataFrame([], "id_modalidade bigint, nome_modalidade string")
    buyers = spark.createDataFrame([], "orgao_entidade_id string, nome_orgao string, codigo_unidade string, nome_unidade string")
    suppliers = spark.createDataFrame([("8", "Stored", None, None)], "cnpj_contratada string, nome_contratada string, nome_razao_social string, ni_fornecedor string")
    fact = fact_contracts(silver)
    for month, expected in {"202312": [], "202401": [("202401", "Old")], "202402": [("202401", "Old")], None: [("202401", "New"), ("202403", "New")]}.items():
        star = audits.star_as_of(fact, silver, loads, types, buyers, suppliers, month)
        named = audits.facts_with_names(star).orderBy("ano_mes_coleta").collect()
        assert [(r.ano_mes_coleta, r.nome_contratada) for r in named] == expected
        assert star.calendar.where("ano = 2040").count() == len(expected) and star.suppliers.where("cnpj_contratada = '8'").count() == 1
