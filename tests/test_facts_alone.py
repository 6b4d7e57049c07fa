"""Facts and what is computed from them alone need the raw records only. All rows are made up."""

from pregao import jobs

from tests.rows import raw_frame, record


def folder_of_raw_records(spark, tmp_path):
    rows = [record(posicao=i, numeroControlePNCP=f"c{i}", valorGlobal="2000000", dataAssinatura="20240105") for i in range(3)]
    raw_frame(spark, rows).write.parquet(f"{tmp_path}/contratos_bronze.parquet")
    return str(tmp_path)


def test_facts_are_built_without_dimensions(spark, tmp_path):
    found = jobs.fact_contracts(spark, folder_of_raw_records(spark, tmp_path)).orderBy("id_contrato").collect()
    assert [(r.id_contrato, r.id_contrato_pncp, str(r.data_assinatura)) for r in found] == [
        (202401_000000001 + i, f"c{i}", "2024-01-05") for i in range(3)
    ]


def test_seasonality_reads_facts_only(spark, tmp_path):
    found = jobs.seasonality_all_values(spark, folder_of_raw_records(spark, tmp_path)).collect()
    assert [tuple(r) for r in found] == [(2024, 1, 6.0, 3)]
