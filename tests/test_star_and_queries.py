import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pregao import jobs
from pregao.plans import analytics as A
from pregao.plans import star as G
from pregao.plans.silver import silver_with_lineage
from tests.rows import raw_frame, record


def test_fact_ids_are_month_ranks_by_id(spark, small):
    fact = jobs.star(spark, small).fact
    rows = fact.select("id_contrato", "ano_mes_coleta", "id_contrato_pncp").collect()
    ids = [r.id_contrato for r in rows]
    assert len(ids) == len(set(ids)) == jobs.silver_contracts(spark, small).count()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.ano_mes_coleta, []).append(r.id_contrato - int(r.ano_mes_coleta) * 10**9)
    for m, ranks in by_month.items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_star_integrity_and_pareto_end(spark, small):
    assert jobs.integrity_check(spark, small).count() == 0
    par = jobs.supplier_pareto(spark, small).collect()
    assert par[-1].pct_acumulado == 100.0
    assert [r.rank for r in par] == list(range(1, len(par) + 1))


def test_dimension_rules(spark):
    recs = [
        # made-up records: a renamed buyer, a supplier seen in two months, a type with a blank first name
        record("2024_01", 1, 0, numeroControlePNCP="A", orgaoEntidade={"cnpj": "1", "razaoSocial": "OLD", "poderId": None, "esferaId": None},
               tipoPessoa="PJ", niFornecedor="S1", nomeRazaoSocialFornecedor="FIRST", tipoContrato={"id": "9", "nome": " "}),
        record("2024_01", 1, 1, numeroControlePNCP="B", orgaoEntidade={"cnpj": "1", "razaoSocial": "LATER IN MONTH", "poderId": None, "esferaId": None},
               tipoContrato={"id": "9", "nome": "Named"}),
        record("2024_02", 1, 0, numeroControlePNCP="C", orgaoEntidade={"cnpj": "1", "razaoSocial": None, "poderId": None, "esferaId": None},
               tipoPessoa="PJ", niFornecedor="S1", nomeRazaoSocialFornecedor="SECOND", tipoContrato={"id": "9", "nome": "Final"}),
    ]
    sl = silver_with_lineage(raw_frame(spark, recs))
    buyers = G.dim_buyer(sl).collect()
    assert [(b.orgao_entidade_id, b.nome_orgao) for b in buyers] == [("1", None)]
    stored = spark.createDataFrame([("S1", "OLD", "OLD", "S1-stored")], "cnpj_contratada string, nome_contratada string, nome_razao_social string, ni_fornecedor string")
    sup = G.dim_supplier(sl, stored).collect()
    assert [(s.nome_contratada, s.ni_fornecedor) for s in sup] == [("SECOND", "S1-stored")]
    types = G.dim_contract_type(sl).collect()
    assert [(t.id_modalidade, t.nome_modalidade) for t in types] == [(9, "Final")]


def test_rounding_and_ties_in_queries(spark):
    fact = spark.createDataFrame(
        [
            (1, "S1", Decimal("10.00"), dt.date(2024, 1, 1)),
            (2, "S2", Decimal("10.00"), dt.date(2024, 1, 1)),
            (3, None, Decimal("5.00"), dt.date(2024, 1, 1)),
            (4, "S3", Decimal("0.00"), dt.date(2024, 1, 1)),
        ],
        "id_contrato bigint, cnpj_contratada string, valor_global decimal(18,2), data_assinatura date",
    )
    empty = spark.createDataFrame([], "cnpj_contratada string, nome_contratada string")
    star = G.Star(fact=fact, types=None, statuses=None, buyers=None, suppliers=empty, calendar=None)
    rows = A.supplier_pareto(star, 5).collect()
    assert [(r.rank, r.cnpj_contratada, r.pct_acumulado) for r in rows] == [(1, "S1", 80.0), (2, "S2", 80.0), (3, None, 100.0)]
    assert rows[0].nome == "S1"


def test_integrity_violations_agree_with_sql(spark):
    import duckdb

    from pregao.plans import sql_statements
    from tests.compare import diff

    recs = [
        # made-up records: type 5 only ever has a blank name, status 3 gets a name a month late
        record("2024_01", 1, 0, numeroControlePNCP="A", valorGlobal="1", tipoContrato={"id": "5", "nome": " "}, situacaoContratoId="3"),
        record("2024_02", 1, 0, numeroControlePNCP="B", valorGlobal="2", tipoContrato={"id": "1", "nome": "Um"},
               situacaoContratoId="3", situacaoContratoNome="Ativo"),
        record("2024_02", 1, 1, numeroControlePNCP="C", valorGlobal="3", tipoContrato={"id": "5", "nome": ""}),
    ]
    raw = raw_frame(spark, recs)
    empty = {
        "modalidades_gold": "id_modalidade bigint, nome_modalidade string",
        "orgaos_gold": "orgao_entidade_id string, nome_orgao string, codigo_unidade string, nome_unidade string",
        "fornecedores_gold": "cnpj_contratada string, nome_contratada string, nome_razao_social string, ni_fornecedor string",
    }
    stored = {k: spark.createDataFrame([], v) for k, v in empty.items()}
    sl = silver_with_lineage(raw)
    got = G.integrity_check(sl, G.fact_contracts(sl), G.dim_calendar(spark), stored["modalidades_gold"],
                            stored["orgaos_gold"], stored["fornecedores_gold"]).collect()
    con = duckdb.connect()
    con.register("contratos_bronze", raw.toArrow())
    for name, df in stored.items():
        con.register(name, df.toArrow())
    expected = con.execute(sql_statements.query("integrity_check")).fetchall()
    assert sorted(tuple(r) for r in got) == sorted(expected) == [
        ("202401", "id_modalidade", 1), ("202401", "id_situacao", 1), ("202402", "id_modalidade", 1)
    ]
    assert not any(diff(got, expected))
