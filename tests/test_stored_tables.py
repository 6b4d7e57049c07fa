"""Stored tables on file systems other than the local disk, load order, damaged files and streams of folders.

The contract records here are made up for the tests.
"""

import datetime as dt
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from pregao import jobs
from pregao.plans.incremental import Warehouse, ingest_manifest, late_month_refresh, read_silver, silver_incremental_build
from pregao.plans.raw import raw_page_scan
from pregao.schemas import FACT_SCHEMA
from tests.rows import raw_frame, record

NO_LOADS = "camada string, ano_mes_coleta string, concluido_em timestamp, linhas long"


@pytest.fixture(scope="module")
def mounted(spark, small):
    """The smallest tables under a path that only Spark's own file systems can open."""
    conf = spark._jsc.hadoopConfiguration()
    name = f"m{uuid.uuid4().hex[:8]}"
    conf.set(f"fs.viewfs.mounttable.{name}.link./in", f"file://{os.path.abspath(small)}")
    return f"viewfs://{name}/in"


def contract(value, mes="2024_01"):
    return record(mes, numeroControlePNCP="C1", valorGlobal=value, valorInicial=value, dataAssinatura="2024-01-05")


def test_refresh_returns_the_new_value_though_all_loads_have_one_time(spark, tmp_path, small):
    t = jobs.inputs(spark, small)
    gold = (t.modalidades_gold, t.orgaos_gold, t.fornecedores_gold)
    wh = Warehouse(spark, str(tmp_path))
    for value in ("1", "2", "3"):
        fresh = late_month_refresh(raw_frame(spark, [contract(value)]), *gold, wh, ["202401"]).collect()
        assert [float(r.valor_global) for r in fresh] == [float(value)]
    assert wh.read_dim("dim_tempo", None).count() > 0


def test_only_the_silver_scan_skips_damaged_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    silver_incremental_build(raw_frame(spark, [contract("1"), contract("1", "2024_02")]), spark.createDataFrame([], NO_LOADS), wh)
    damaged = next(os.path.join(d, f) for d, _, fs in os.walk(tmp_path / "silver" / "ano_mes_coleta=202401") for f in fs if f.endswith(".parquet"))
    os.chmod(damaged, 0o600)
    with open(damaged, "wb") as f:
        f.write(b"damaged")
    crc = os.path.join(os.path.dirname(damaged), f".{os.path.basename(damaged)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert [r[0] for r in read_silver(spark, str(tmp_path), ["ano_mes_coleta"]).collect()] == ["202402"]
    with pytest.raises(Exception):
        wh.read_months("silver", "silver", read_silver(spark, str(tmp_path)).schema).collect()


def test_text_behind_a_page_makes_it_unreadable(spark):
    bodies = ['[{"numeroControlePNCP":"C1"}]', '[{"numeroControlePNCP":"C1"}] lixo', '[{"numeroControlePNCP":"C1"}],[]', " [] ", ""]
    pages = spark.createDataFrame([(f"2024_01/pagina_{k}.json", "2024_01", k, dt.datetime(2024, 2, 1), b) for k, b in enumerate(bodies)], "arquivo string, mes_coleta string, pagina int, gravado_em timestamp, conteudo string")
    assert [r.pagina for r in raw_page_scan(pages).collect()] == [0]
    found = ingest_manifest(pages).first()
    assert (found.status, found.registros, found.paginas_vazias, found.paginas_ilegiveis) == ("falha", 1, 2, 2)


def test_streams_read_tables_of_several_files(spark, small, tmp_path):
    for name in ("contratos_bronze", "paginas_bronze"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("modalidades_gold", "orgaos_gold", "fornecedores_gold"):
        shutil.copy(f"{small}/{name}.parquet", tmp_path)
    folder = str(tmp_path)
    streamed, batch = jobs.streaming_page_manifest(spark, folder), jobs.ingest_manifest(spark, folder)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.select(*streamed.columns).collect()))
    assert jobs.streaming_silver_ingest(spark, folder).select("id", "ano_mes_coleta").exceptAll(jobs.silver_contracts(spark, folder).select("id", "ano_mes_coleta")).count() == 0
    assert jobs.streaming_monthly_totals(spark, folder).count() > 0
