"""The refresh of late months cleans the raw records into its own warehouse and loads the star from there. All rows are made up."""

from pregao import jobs

from tests.rows import raw_frame, record


def test_star_is_loaded_from_the_silver_just_written(spark, tmp_path, monkeypatch):
    rows = [record(mes=m, numeroControlePNCP=f"{m}-{i}", posicao=i, valorGlobal="10") for m in ("2024_01", "2024_02") for i in range(2)]
    raw_frame(spark, rows).write.parquet(f"{tmp_path}/contratos_bronze.parquet")
    empty = {
        "carregamentos": "camada string, ano_mes_coleta string, concluido_em timestamp_ntz",
        "modalidades_gold": "id_modalidade int, nome_modalidade string",
        "orgaos_gold": "orgao_entidade_id string, nome_orgao string, codigo_unidade string, nome_unidade string",
        "fornecedores_gold": "cnpj_contratada string, nome_contratada string, nome_razao_social string, ni_fornecedor string",
    }
    for name, columns in empty.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")

    def second_cleaning(*_):
        raise AssertionError("the raw records are cleaned a second time")

    monkeypatch.setattr(jobs, "silver_lineage", second_cleaning)
    found = jobs.late_month_refresh(spark, str(tmp_path)).collect()
    assert sorted(r.id_contrato_pncp for r in found) == ["2024_01-0", "2024_01-1", "2024_02-0", "2024_02-1"]
