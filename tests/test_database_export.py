import json
import os
import uuid

import pytest

from pregao.plans.star import Star
from pregao.sources.database import DatabaseTable, export_star


def _made_up_database(folder):
    """A database that only keeps the statements of each committed transaction, one file each, and fails on one id."""

    class Connection:
        def __init__(self):
            self.done = []

        def cursor(self):
            return self

        def execute(self, sql, values):
            self.done.append([sql, [list(values)]])

        def executemany(self, sql, rows):
            if any("broken" in row for row in rows):
                raise ValueError("the database refuses this row")
            self.done.append([sql, [list(map(str, row)) for row in rows]])

        def commit(self):
            name = f"{folder}/{len(os.listdir(folder)):04d}-{uuid.uuid4().hex}"
            with open(name, "w") as f:
                json.dump(self.done, f)
            self.done = []

        def close(self):
            self.done = []

    class Source(DatabaseTable):
        @classmethod
        def name(cls):
            return "made_up_database"

        def connect(self):
            return Connection()

    return Source


def _star(spark, facts):
    one = lambda schema, *row: spark.createDataFrame([row], schema)
    return Star(
        fact=spark.createDataFrame(facts, "id_contrato long, id_contrato_pncp string, ano_mes_coleta string").repartition(3),
        types=one("id_modalidade int, nome_modalidade string", 1, "Um"), statuses=one("id_situacao int, nome_situacao string", 1, "Um"),
        buyers=one("orgao_entidade_id string, nome_orgao string", "1", "Um"), suppliers=one("cnpj_contratada string, nome_contratada string", "1", "Um"),
        calendar=one("id_data date, ano int", None, 2024),
    )


def _published(folder):
    """The transactions that touch the fact table itself, as (statements, rows staged for them)."""
    done = [json.load(open(f"{folder}/{name}")) for name in sorted(os.listdir(folder))]
    staged = {}
    for sql, rows in (s for t in done for s in t if s[0].startswith("INSERT INTO fato_contratos_carga")):
        for _, part, contract, *_ in rows:
            staged.setdefault(part, []).append(contract)
    found = []
    for transaction in done:
        if transaction and transaction[0][0].startswith("DELETE FROM fato_contratos WHERE"):
            parts = [values[0][0] for sql, values in transaction if sql.startswith("INSERT INTO fato_contratos (")]
            found.append((transaction[0][1][0][0], sorted(c for p in parts for c in staged.get(p, []))))
    return found, done


def test_each_month_is_published_in_one_transaction_after_the_dimensions(spark, tmp_path):
    facts = [(k, f"C{k}", "202401" if k < 5 else "202402") for k in range(8)]
    export_star(_star(spark, facts), {}, source=_made_up_database(str(tmp_path)))
    found, done = _published(str(tmp_path))
    assert found == [("202401", ["0", "1", "2", "3", "4"]), ("202402", ["5", "6", "7"])]
    tables = [sql.split()[2] for t in done for sql, _ in t if sql.startswith("INSERT INTO") and "_carga (" not in sql]
    assert list(dict.fromkeys(tables))[:5] == ["dim_tempo", "dim_modalidades", "dim_situacoes", "dim_orgaos", "dim_fornecedores"]


def test_a_failed_task_publishes_nothing_and_other_months_stay(spark, tmp_path):
    facts = [(1, "fine", "202401"), (2, "broken", "202402"), (3, "fine", "202402")]
    with pytest.raises(Exception, match="refuses"):
        export_star(_star(spark, facts), {}, ["202402"], source=_made_up_database(str(tmp_path)))
    found, done = _published(str(tmp_path))
    assert found == []
    assert done[-1][0][0].startswith("DELETE FROM fato_contratos_carga")
