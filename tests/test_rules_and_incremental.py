import datetime as dt

from pyspark.sql import functions as F

from pregao.operators import rules
from pregao.plans import incremental as I
from pregao.plans.silver import silver_contracts, silver_with_lineage
from pregao.session import new_run_dir
from tests.rows import raw_frame, record


def test_rules_count_like_brute_force(spark):
    vals = [("12345678901234", "PJ", "10", "2024"), ("1234", "pj", "abc", "20255"), (None, None, None, None),
            ("12345678901234", "PE", "-1", "2019"), ("", "PF", "2e10", "2026")]
    df = spark.createDataFrame(vals, "cnpj string, tipo string, valor string, ano string")
    suite = [
        rules.NotNull("cnpj"),
        rules.MatchRegex("cnpj", mostly=0.5, regex=r"^\d{14}$"),
        rules.Between("valor", min_value=0, max_value=2e10),
        rules.InSet("tipo", values=("PJ", "PF")),
        rules.Between("ano", min_value=2020, max_value=2026),
        rules.Unique("cnpj"),
        rules.ColumnExists("niFornecedor"),
    ]
    got = {(r.rule, r.column): r for r in rules.evaluate(df, suite).collect()}
    nn = got[("expect_column_values_to_not_be_null", "cnpj")]
    assert (nn.element_count, nn.missing_count, nn.unexpected_count, nn.success) == (5, 1, 1, False)
    rx = got[("expect_column_values_to_match_regex", "cnpj")]
    assert (rx.unexpected_count, rx.unexpected_percent, rx.success) == (2, 50.0, True)
    bt = got[("expect_column_values_to_be_between", "valor")]
    assert (bt.unexpected_count, bt.success) == (2, False)
    st = got[("expect_column_values_to_be_in_set", "tipo")]
    assert st.unexpected_count == 2
    yr = got[("expect_column_values_to_be_between", "ano")]
    assert yr.unexpected_count == 2
    un = got[("expect_column_values_to_be_unique", "cnpj")]
    assert un.unexpected_count == 2
    ex = got[("expect_column_to_exist", "niFornecedor")]
    assert ex.success is False and ex.element_count is None
    res = rules.evaluate(df, suite)
    s = rules.summary(res, df).collect()[0]
    assert (s.linhas_validadas, s.regras_avaliadas, s.regras_ok, s.sucesso) == (5, 7, 1, False)
    assert s.pct_ok == 14.29
    bad = rules.unexpected_values(df, suite, res).collect()
    assert ("expect_column_values_to_be_in_set", "tipo", "pj", 1) in [tuple(r) for r in bad]
    empty = rules.summary(rules.evaluate(df, []), df).collect()[0]
    assert empty.sucesso is True and empty.pct_ok is None


def test_incremental_silver_is_idempotent(spark):
    recs = [record(m, 1, i, numeroControlePNCP=f"C{i}", valorGlobal="1") for i, m in enumerate(["2024_01", "2024_02", "2024_03"])]
    recs += [record("2024_02", 2, 0, numeroControlePNCP="C1", valorGlobal="1"), record("2024_03", 2, 0, numeroControlePNCP="C9", valorGlobal="1e11")]
    raw = raw_frame(spark, recs)
    loads = spark.createDataFrame([("silver", "202401", dt.datetime(2024, 1, 1), 1)], "camada string, ano_mes_coleta string, concluido_em timestamp_ntz, linhas bigint")
    wh = I.Warehouse(spark, new_run_dir(spark, "test-silver"))
    first = I.silver_incremental_build(raw, loads, wh)
    assert sorted(r.ano_mes_coleta for r in first.collect()) == ["202402", "202403"]
    assert I.silver_incremental_build(raw, loads, wh).count() == 0
    assert sorted(map(tuple, wh.audit().collect())) == [("202402", 2, 1, 0, 1), ("202403", 2, 0, 1, 1)]
    back = I.read_silver(spark, wh.root, ["id", "ano_mes_coleta"]).collect()
    assert sorted(tuple(r) for r in back) == [("C1", "202402"), ("C2", "202403")]


def test_gold_load_rejects_month_with_orphan_type_and_refresh_replaces(spark):
    recs = [
        # made-up records: month 2 uses type 5 whose only name is blank, so it cannot resolve
        record("2024_01", 1, 0, numeroControlePNCP="A", valorGlobal="1", tipoContrato={"id": "1", "nome": "Um"}),
        record("2024_02", 1, 0, numeroControlePNCP="B", valorGlobal="2", tipoContrato={"id": "5", "nome": ""}),
        record("2024_03", 1, 0, numeroControlePNCP="C", valorGlobal="3", tipoContrato={"id": "1", "nome": "Um"}),
    ]
    raw = raw_frame(spark, recs)
    none = spark.createDataFrame([], "camada string, ano_mes_coleta string, concluido_em timestamp_ntz, linhas bigint")
    types = spark.createDataFrame([], "id_modalidade bigint, nome_modalidade string")
    buyers = spark.createDataFrame([], "orgao_entidade_id string, nome_orgao string, codigo_unidade string, nome_unidade string")
    sups = spark.createDataFrame([], "cnpj_contratada string, nome_contratada string, nome_razao_social string, ni_fornecedor string")
    wh = I.Warehouse(spark, new_run_dir(spark, "test-gold"))
    sl = silver_with_lineage(raw)
    added = I.gold_incremental_load(sl, none, types, buyers, sups, wh)
    assert sorted(r.ano_mes_coleta for r in added.collect()) == ["202401", "202403"]
    assert I.gold_incremental_load(sl, none, types, buyers, sups, wh).count() == 0
    # The index of keys tells later loads since when a type has a name.
    index = wh.read_dim("chaves", None).where("chave = 'id_modalidade'")
    assert [(r.valor, r.desde) for r in index.collect()] == [("1", "202401")]
    later = silver_with_lineage(raw_frame(spark, [
        record("2024_04", 1, 0, numeroControlePNCP="D", valorGlobal="4", tipoContrato={"id": "1", "nome": ""}),
        record("2024_05", 1, 0, numeroControlePNCP="E", valorGlobal="5", tipoContrato={"id": "5", "nome": ""}),
    ]))
    assert [r.ano_mes_coleta for r in I.gold_incremental_load(later, none, types, buyers, sups, wh).collect()] == ["202404"]
    def summaries():
        return {r.ano_mes_coleta: (r.contratos, int(r.valor_total), int(r.valor_positivo)) for r in I.read_summaries(wh).collect()}

    assert summaries() == {"202401": (1, 1, 1), "202403": (1, 3, 3), "202404": (1, 4, 4)}
    refreshed = raw.where(F.col("mes_coleta") != "2024_03")
    out = I.late_month_refresh(refreshed, types, buyers, sups, wh, months=["202403"])
    assert out.count() == 0
    facts = wh.read_months("gold", "fato_contratos", I.FACT_SCHEMA)
    assert sorted(r.ano_mes_coleta for r in facts.collect()) == ["202401", "202404"]
    assert set(summaries()) == {"202401", "202404"}


def test_refresh_plan_rules(spark):
    man = spark.createDataFrame(
        [("2026_03/_manifesto.json", "ok", 2, 10), ("2025_08/_manifesto.json", "ok", 2, 10), ("2025_09/_manifesto.json", None, None, None)],
        "arquivo string, status string, total_paginas int, total_registros int",
    )
    probes = spark.createDataFrame(
        [("2026_03", dt.datetime(2026, 3, 21, 1), 3, 200), ("2026_03", dt.datetime(2026, 3, 21, 2), None, 503),
         ("2025_08", dt.datetime(2026, 3, 21, 1), 5, 200)],
        "mes_coleta string, consultado_em timestamp_ntz, totalPaginas int, http_status int",
    )
    plan = {r.mes_coleta: r for r in I.refresh_plan(man, probes, dt.date(2026, 3, 21)).collect()}
    assert (plan["2026_03"].buscar, plan["2026_03"].motivo, plan["2026_03"].idade_meses) == (True, "mais_paginas", 0)
    assert (plan["2025_08"].buscar, plan["2025_08"].idade_meses) == (False, 7)
    assert (plan["2025_09"].buscar, plan["2025_09"].motivo) == (True, "sem_manifesto")
    assert len(plan) == 63


def _loads(spark, rows=()):
    return spark.createDataFrame(list(rows), "camada string, ano_mes_coleta string, concluido_em timestamp_ntz, linhas bigint")


def test_stopped_run_leaves_nothing_visible_and_month_by_month_equals_one_run(spark):
    recs = [
        # made-up records over three months, with a repeated copy
        record(m, 1, i, numeroControlePNCP=f"C{i % 4}", valorGlobal=str(i + 1))
        for i, m in enumerate(["2024_01", "2024_01", "2024_02", "2024_03", "2024_03", "2024_03"])
    ]
    raw = raw_frame(spark, recs)
    whole = I.Warehouse(spark, new_run_dir(spark, "test-whole"))
    I.silver_incremental_build(raw, _loads(spark), whole)
    expected = sorted(tuple(r) for r in I.read_silver(spark, whole.root).collect())

    stepwise = I.Warehouse(spark, new_run_dir(spark, "test-steps"))
    # a run that wrote data for 2024_01 but stopped before logging it
    silver_with_lineage(raw.where(F.col("mes_coleta") == "2024_01")).withColumn("carga", F.lit("lost")).write.partitionBy(
        "ano_mes_coleta", "carga"
    ).parquet(stepwise.path("silver"))
    assert I.read_silver(spark, stepwise.root).count() == 0
    done = []
    for month in ["2024_01", "2024_02", "2024_03"]:
        held = [("silver", m, dt.datetime(2024, 1, 1), 0) for m in ["202401", "202402", "202403"] if m != month.replace("_", "") and m not in done]
        I.silver_incremental_build(raw, _loads(spark, held), stepwise)
        done.append(month.replace("_", ""))
    got = sorted(tuple(r) for r in I.read_silver(spark, stepwise.root).collect())
    assert got == expected
    assert len(expected) == 6


def test_numbers_with_outer_white_space_are_unexpected(spark):
    df = spark.createDataFrame([("5",), ("5.0",), ("1e1",), (" 5",), ("5 ",), ("",), ("NaN",), ("11",), (None,)], "v string")
    found = rules.evaluate(df, [rules.Between("v", min_value=0, max_value=10)]).first()
    assert (found.element_count, found.missing_count, found.unexpected_count, found.success) == (9, 1, 5, False)
