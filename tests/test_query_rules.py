import datetime as dt

from pregao.plans import analytics as A
from pregao.plans import charts as C
from pregao.plans import star as G
from pregao.plans.silver import silver_contracts, silver_with_lineage
from tests.rows import raw_frame, record


def _buyer(cnpj, name):
    return {"cnpj": cnpj, "razaoSocial": name, "poderId": None, "esferaId": None}


def make_star(spark):
    # made-up contracts: publication delays of -1, 0, 20, 21 and 181 days, two buyers spelled with and
    # without accents, an end date on as_of, one in 2035 and a signing year of 8406
    sign = dt.date(2024, 3, 1)
    rows = []
    for i, delay in enumerate([-1, 0, 20, 21, 181]):
        pub = sign + dt.timedelta(days=delay)
        rows.append(record("2024_03", 1, i, numeroControlePNCP=f"D{i}", valorGlobal="100", dataAssinatura=sign.isoformat(),
                           dataPublicacaoPncp=pub.isoformat() + "T10:00:00",
                           orgaoEntidade=_buyer("11111111000111", "UNIVERSIDADE DE SÃO PAULO"),
                           dataVigenciaFim="2026-03-21" if i == 0 else "2026-03-22"))
    rows.append(record("2024_03", 1, 9, numeroControlePNCP="S1", valorGlobal="50", dataAssinatura="2024-03-02",
                       orgaoEntidade=_buyer("22222222000122", "Universidade de Sao Paulo"), dataVigenciaFim="2035-06-30"))
    rows.append(record("2024_03", 1, 10, numeroControlePNCP="F1", valorGlobal="7", dataAssinatura="8406-05-01",
                       orgaoEntidade=_buyer("33333333000133", "PREFEITURA 100% \\ DIGITAL")))
    raw = raw_frame(spark, rows)
    return raw, G.build_star(silver_with_lineage(raw))


def test_delay_and_activity_boundaries(spark):
    raw, star = make_star(spark)
    q9 = A.publication_delay(star).collect()[0]
    assert (q9.ano, q9.total, q9.publicacao_tardia, q9.delay_maximo) == (2024, 4, 2, 181)
    g6 = {r.delay: r.qtd for r in C.delay_distribution(star).collect()}
    assert sorted(g6) == [0, 20, 21]
    active = A.active_commitments(star, dt.date(2026, 3, 21)).collect()[0]
    assert (active.qtd_total, active.contratos_ativos) == (6, 5)


def test_accents_matter_for_phrases_but_not_for_loose_patterns(spark):
    raw, star = make_star(spark)
    q7 = A.buyer_top_contracts(star).collect()
    assert {r.id_contrato_pncp for r in q7} == {"D0", "D1", "D2", "D3", "D4"}
    g7 = C.buyer_top_suppliers(star).collect()
    assert sum(r.qtd for r in g7) == 6


def test_search_terms_keep_wildcards_and_literal_backslash(spark):
    raw, star = make_star(spark)
    assert [r.id_contrato_pncp for r in A.search_buyer(star, "100%").collect()] == ["F1"]
    assert [r.id_contrato_pncp for r in A.search_buyer(star, "% \\ dig").collect()] == ["F1"]
    assert A.search_buyer(star, "a_x_z").count() == 0


def test_far_years_stay_in_silver_and_calendar_grows(spark):
    raw, star = make_star(spark)
    far = [r for r in silver_contracts(raw).collect() if r.id == "F1"][0]
    assert far.data_assinatura == dt.datetime(8406, 5, 1)
    fact = {r.id_contrato_pncp: r for r in star.fact.collect()}
    assert fact["F1"].data_assinatura is None
    days = {r.id_data for r in star.calendar.collect()}
    assert dt.date(2035, 6, 30) in days and dt.date(2030, 12, 31) in days


def test_type_year_pivot_fills_empty_cells_and_keeps_odd_names(spark):
    from decimal import Decimal

    fact = spark.createDataFrame(
        [(1, Decimal("500000000.00"), dt.date(2024, 1, 1)), (2, Decimal("250000000.00"), dt.date(2025, 1, 1))],
        "id_modalidade int, valor_global decimal(18,2), data_assinatura date",
    )
    types = spark.createDataFrame([(1, "Tipo A.1 `x`")], "id_modalidade int, nome_modalidade string")
    star = G.Star(fact=fact, types=types, statuses=None, buyers=None, suppliers=None, calendar=None)
    got = sorted(tuple(r) for r in C.type_year_pivot(star).collect())
    assert got == [(2024, "N/I", 0.0), (2024, "Tipo A.1 `x`", 0.5), (2025, "N/I", 0.25), (2025, "Tipo A.1 `x`", 0.0)]
