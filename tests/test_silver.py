import datetime as dt

from pyspark.sql import functions as F

from pregao.plans import raw as R
from pregao.plans import silver as S
from tests.rows import raw_frame, record


def test_first_copy_per_month_and_cap(spark):
    recs = [
        # made-up records exercising the first-copy rule
        record("2024_01", 1, 5, numeroControlePNCP="A", valorGlobal="10"),
        record("2024_01", 2, 0, numeroControlePNCP="A", valorGlobal="11"),
        record("2024_02", 1, 0, numeroControlePNCP="A", valorGlobal="12"),
        record("2024_01", 1, 1, numeroControlePNCP="B", valorGlobal="20000000000"),
        record("2024_01", 1, 9, numeroControlePNCP="B", valorGlobal="5"),
        record("2024_01", 1, 2, numeroControlePNCP="", numeroControlePncpCompra="P1", valorGlobal="1e10"),
        record("2024_01", 1, 3, numeroControlePNCP=None, numeroControlePncpCompra=None, valorGlobal="1"),
        record("2024_01", 1, 4, numeroControlePNCP=None, numeroControlePncpCompra=None, valorGlobal="2"),
        record("2024_01", 1, 4, numeroControlePNCP=None, numeroControlePncpCompra=None, valorGlobal="2"),
    ]
    silver = S.silver_contracts(raw_frame(spark, recs))
    got = sorted((r.ano_mes_coleta, r.id, r.valor_global) for r in silver.collect())
    assert got == [("202401", "", 1.0), ("202401", "A", 10.0), ("202401", "P1", 1e10), ("202402", "A", 12.0)]
    audit = {r.ano_mes_coleta: r for r in S.load_audit(raw_frame(spark, recs)).collect()}
    a = audit["202401"]
    assert (a.lidos, a.duplicados, a.acima_teto, a.gravados) == (8, 4, 1, 3)
    assert a.lidos == a.duplicados + a.acima_teto + a.gravados
    written = silver.groupBy("ano_mes_coleta").agg(F.count("*").alias("linhas"))
    assert {r.ano_mes_coleta: r for r in S.audit_of_load(raw_frame(spark, recs), written).collect()} == audit


def test_company_supplier_alias_and_strings(spark):
    recs = [
        # made-up records exercising flattening and cleaning
        record(numeroControlePNCP=" X1 ", tipoPessoa="PJ", niFornecedor="123", nomeRazaoSocialFornecedor="\tACME  ",
               valorParcela=None, valorParcelas="7.5", dataAssinatura="20240115",
               tipoContrato={"id": "3.7", "nome": "None"}, processo="nan"),
        record(posicao=1, numeroControlePNCP="X2", tipoPessoa="pj", niFornecedor="456", valorParcela="1", valorParcelas="9"),
    ]
    rows = {r.id: r for r in S.silver_contracts(raw_frame(spark, recs)).collect()}
    a, b = rows["X1"], rows["X2"]
    assert a.cnpj_contratada == "123" and b.cnpj_contratada == ""
    assert a.nome_contratada == "ACME" and a.nome_razao_social_fornecedor == "ACME"
    assert a.valor_parcelas == 7.5 and b.valor_parcelas == 1.0
    assert a.modalidade_id == 3 and a.modalidade_nome == "" and a.processo == ""
    assert a.data_assinatura == dt.datetime(2024, 1, 15)
    assert a.data_coleta == S.DEFAULT_RUN_TS


def test_raw_null_profile_counts_true_nulls_only(spark):
    recs = [record(posicao=i, numeroControlePNCP="A" if i else None, numeroControlePncpCompra=None, processo="" if i == 1 else "p") for i in range(3)]
    prof = {r.coluna: r.pct_nulos for r in S.raw_null_profile(raw_frame(spark, recs)).collect()}
    assert prof["id"] == 33.33
    assert "processo" not in prof
    assert prof["valor_global"] == 100.0


def test_page_scan_keeps_number_text_and_skips_bad_files(spark):
    body = (
        '[{"numeroControlePNCP":"C1","valorGlobal":1234.50,"valorInicial":12345678.9,'
        '"objetoContrato":"texto com \\"aspas\\": 12 e \\u00e7","tipoContrato":{"id":7,"nome":"Empenho"},'
        '"categoriaProcesso":null},5,{"numeroControlePNCP":"C2","valorGlobal":-1.0E10}]'
    )
    pages = spark.createDataFrame(
        [
            ("2024_01/pagina_0001.json", "2024_01", 1, dt.datetime(2024, 2, 1), body),
            ("2024_01/pagina_0002.json", "2024_01", 2, dt.datetime(2024, 2, 1), '[{"numeroControlePNCP":"C3"'),
            ("2024_01/pagina_0003.json", "2024_01", 3, dt.datetime(2024, 2, 1), '{"erro": "limite"}'),
            ("2024_01/pagina_0004.json", "2024_01", 4, dt.datetime(2024, 2, 1), "[]"),
            ("2024_01/pagina_0005.json", "2024_01", 5, dt.datetime(2024, 2, 1), ""),
        ],
        "arquivo string, mes_coleta string, pagina int, gravado_em timestamp_ntz, conteudo string",
    )
    rows = R.raw_page_scan(pages).orderBy("pagina", "posicao").collect()
    assert [(r.pagina, r.posicao) for r in rows] == [(1, 0), (1, 1), (1, 2)]
    first, second, third = rows
    assert first.valorGlobal == "1234.50" and first.valorInicial == "12345678.9"
    assert first.objetoContrato == 'texto com "aspas": 12 e ç'
    assert first.tipoContrato.id == "7" and first.categoriaProcesso is None
    assert all(getattr(second, f) is None for f in ("numeroControlePNCP", "valorGlobal", "tipoContrato"))
    assert third.valorGlobal == "-1.0E10"
    from pregao.plans import incremental as I

    man = I.ingest_manifest(pages).collect()[0]
    assert (man.paginas, man.registros, man.paginas_vazias, man.paginas_ilegiveis, man.status) == (5, 3, 2, 2, "falha")


def test_recent_months_scan(spark):
    recs = [record(m, 1, i) for i, m in enumerate(["2024_01", "2024_02", "2024_03", "2024_03"])]
    df = raw_frame(spark, recs)
    assert sorted(r.mes_coleta for r in R.recent_months_scan(df, 2).collect()) == ["2024_02", "2024_03", "2024_03"]
    assert R.recent_months_scan(df, None).count() == 4
    assert R.recent_months_scan(df, 10).count() == 4


def test_only_repeated_ids_leave_their_partition(spark):
    rows = [record(posicao=i, numeroControlePNCP=f"c{i}") for i in range(8)]
    rows += [record(pagina=2, numeroControlePNCP="c0"), record("2024_02", numeroControlePNCP="c1"), record(pagina=3), record(pagina=4), record(pagina=4)]
    flat = R.flatten_records(raw_frame(spark, rows)).withColumn("_read", F.spark_partition_id())

    def places(df):
        return sorted((r.mes_coleta, r.id or "", r.pagina, r.posicao) for r in df.collect())

    found = S.first_copies_of_stored(flat)
    assert places(found) == places(S.dedup_keep_first(flat)) == places(S.first_copies_of_stored(flat, most_repeated=0))
    assert len(places(found)) == 10
    unique = found.where("id NOT IN ('c0')").withColumn("_now", F.spark_partition_id()).collect()
    assert len(unique) == 8 and all(r._now == r._read for r in unique)


def test_the_value_cap_is_checked_before_records_are_cleaned(spark):
    values = [" 10000000000 ", " 10000000000.01", "1e11", "1e999", "NaN", None, "-5"]
    raw = raw_frame(spark, [record(posicao=i, numeroControlePNCP=f"c{i}", valorGlobal=v) for i, v in enumerate(values)])
    cleaned = S.clean_first_copies(R.flatten_records(raw))
    assert {r.id: r.valor_global for r in cleaned.collect()} == {"c0": 1e10, "c3": 0.0, "c4": 0.0, "c5": 0.0, "c6": -5.0}
    # A filter on the cleaned value would repeat its cleaning, missing tokens included.
    filters = [line for line in cleaned._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("None" in line for line in filters)
