"""The nightly update on a few made-up months."""

import datetime as dt

import pytest

from pregao.plans import nightly
from pregao.plans.incremental import Warehouse, read_silver
from pregao.schemas import BUYER_SCHEMA, FACT_SCHEMA, SUPPLIER_SCHEMA
from pregao.session import new_run_dir
from tests.rows import raw_frame, record

RUN = dt.datetime(2026, 3, 21)


def _record(mes, value, type_id="1", name="Um"):
    return record(mes, 1, 0, numeroControlePNCP=f"{mes}-{type_id}", valorGlobal=value, tipoContrato={"id": type_id, "nome": name})


def _update(spark, warehouse, rows, collected, run_ts=RUN, loads=()):
    manifests = spark.createDataFrame([(f"{m}/_manifesto.json", s, t) for m, s, t in collected], "arquivo string, status string, data_coleta string")
    log = spark.createDataFrame(list(loads), "camada string, ano_mes_coleta string, concluido_em timestamp_ntz, linhas bigint")
    stored = [spark.createDataFrame([], "id_modalidade bigint, nome_modalidade string"), spark.createDataFrame([], BUYER_SCHEMA), spark.createDataFrame([], SUPPLIER_SCHEMA)]
    found = nightly.nightly_update(raw_frame(spark, rows), manifests, log, *stored, warehouse, run_ts=run_ts)
    return [(r.ano_mes_coleta, r.silver, r.gold, r.linhas_silver, r.linhas_fato) for r in found.collect()]


def _facts(warehouse):
    return {r.ano_mes_coleta: int(r.valor_global) for r in warehouse.read_months("gold", "fato_contratos", FACT_SCHEMA).collect()}


def _loads(warehouse):
    return {(r.camada, r.ano_mes_coleta): r.carga for r in warehouse.log().groupBy("camada", "ano_mes_coleta").agg({"carga": "max"}).toDF("camada", "ano_mes_coleta", "carga").collect()}


def test_only_due_months_are_written(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "nightly"))
    # The type of the second month has no name anywhere, so its facts can't be resolved.
    rows = [_record("2024_01", "1"), _record("2024_02", "2", "5", ""), _record("2024_03", "3")]
    collected = [("2024_01", "ok", "2026-03-01T00:00:00.000000"), ("2024_03", None, None)]
    assert _update(spark, warehouse, rows, collected) == [("202401", "novo", "novo", 1, 1), ("202402", "novo", "rejeitado", 1, 0), ("202403", "novo", "novo", 1, 1)]
    assert _update(spark, warehouse, rows, collected) == [("202402", None, "rejeitado", 0, 0)]
    assert _facts(warehouse) == {"202401": 1, "202403": 3}

    # The first month is collected again, and a new month names the missing type too late for the second.
    before = _loads(warehouse)
    rows = [_record("2024_01", "10"), *rows[1:], _record("2024_04", "4", "5", "Cinco")]
    collected = [("2024_01", "ok", "2026-03-21T12:00:00.000000"), ("2024_03", "falha", "2026-03-21T12:00:00.000000")]
    found = _update(spark, warehouse, rows, collected, RUN + dt.timedelta(days=1))
    assert found == [("202401", "refeito", "refeito", 1, 1), ("202402", None, "rejeitado", 0, 0), ("202404", "novo", "novo", 1, 1)]
    assert _facts(warehouse) == {"202401": 10, "202403": 3, "202404": 4}
    assert {k for k, carga in before.items() if _loads(warehouse)[k] != carga and ":" not in k[0]} == {("silver", "202401"), ("gold", "202401"), ("resumos", "202401")}

    # Once the second month names its type itself, it loads, and nothing is left to do.
    rows[1] = _record("2024_02", "2", "5", "Cinco")
    later = [*collected, ("2024_02", "ok", "2026-03-22T12:00:00.000000")]
    assert _update(spark, warehouse, rows, later, RUN + dt.timedelta(days=2)) == [("202402", "refeito", "novo", 1, 1)]
    assert _update(spark, warehouse, rows, later, RUN + dt.timedelta(days=2)) == []


def test_a_stopped_run_is_finished_by_the_next(spark, monkeypatch):
    warehouse = Warehouse(spark, new_run_dir(spark, "nightly"))
    rows = [_record("2024_01", "1"), _record("2024_02", "2")]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(nightly, "write_facts", stop)
        with pytest.raises(RuntimeError):
            _update(spark, warehouse, rows, [])
    assert _facts(warehouse) == {} and read_silver(spark, warehouse.root).count() == 2
    assert _update(spark, warehouse, rows, []) == [("202401", None, "novo", 0, 1), ("202402", None, "novo", 0, 1)]
    assert _update(spark, warehouse, rows, []) == []
