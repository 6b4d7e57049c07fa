"""Jobs without a SQL statement, checked against plain-Python versions over the sample tables."""

import json
import os
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pregao import jobs
from pregao.plans import sql_statements
from pregao.schemas import RAW_SCHEMA
from tests.compare import diff

FIELDS = [f.name for f in RAW_SCHEMA.fields]
NESTED = {f.name: [s.name for s in f.dataType.fields] for f in RAW_SCHEMA.fields if hasattr(f.dataType, "fields")}


def _text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def parse_pages(path):
    """Landed pages parsed with Python's json, numbers kept as their literal text."""
    rows = []
    for page in pq.read_table(path).to_pylist():
        try:
            data = json.loads(page["conteudo"], parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(data, list):
            continue
        for pos, rec in enumerate(data):
            rec = rec if isinstance(rec, dict) else {}
            row = {"mes_coleta": page["mes_coleta"], "pagina": page["pagina"], "posicao": pos}
            for f in FIELDS[3:]:
                v = rec.get(f)
                if f in NESTED:
                    row[f] = None if not isinstance(v, dict) else {k: _text(v.get(k)) for k in NESTED[f]}
                else:
                    row[f] = _text(v)
            rows.append(row)
    return rows


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_page_scan_matches_python_json(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    expected = parse_pages(os.path.join(folder, "paginas_bronze.parquet"))
    got = jobs.raw_page_scan(spark, folder).collect()
    exp_rows = [tuple((tuple(r[f].values()) if isinstance(r[f], dict) else r[f]) for f in FIELDS) for r in expected]
    only_spark, only_python = diff(got, exp_rows)
    assert len(got) == len(expected)
    assert not only_spark and not only_python, (only_spark, only_python)


def test_silver_from_page_files_matches_sql_over_python_records(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    records = parse_pages(os.path.join(folder, "paginas_bronze.parquet"))

    def struct(names):
        return pa.struct([(n, pa.string()) for n in names])

    schema = pa.schema(
        [("mes_coleta", pa.string()), ("pagina", pa.int32()), ("posicao", pa.int32())]
        + [(f, struct(NESTED[f]) if f in NESTED else pa.string()) for f in FIELDS[3:]]
    )
    table = pa.Table.from_pylist(records, schema=schema)
    con = duckdb.connect()
    con.register("contratos_bronze", table)
    cur = con.execute(sql_statements.query("silver_contracts"))
    expected = cur.fetchall()
    got = jobs.silver_from_page_files(spark, folder).collect()
    only_spark, only_sql = diff(got, expected)
    assert len(got) == len(expected) > 0
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_fifteen_rule_suite_counts_like_python(spark, small):
    view = [r.asDict() for r in jobs.R.validation_view(jobs.inputs(spark, small).contratos_bronze, extended=True).collect()]
    got = {(r.rule, r.column): r for r in jobs.bronze_validation_fifteen_rules(spark, small).collect()}
    n = len(view)

    def col(c):
        return [r[c] for r in view]

    def number(v):
        return float(v) if v is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) else None

    nulls = {c: sum(v is None for v in col(c)) for c in view[0]}
    for c in ["niFornecedor", "numeroControlePNCP", "orgaoEntidade_cnpj", "valorGlobal", "dataAssinatura",
              "dataPublicacaoPncp", "tipoContrato_nome", "categoriaProcesso_nome"]:
        r = got[("expect_column_values_to_not_be_null", c)]
        assert (r.element_count, r.unexpected_count, r.success) == (n, nulls[c], nulls[c] == 0)
    ids = [v for v in col("numeroControlePNCP") if v is not None]
    repeated = sum(ids.count(v) for v in set(ids) if ids.count(v) > 1)
    assert got[("expect_column_values_to_be_unique", "numeroControlePNCP")].unexpected_count == repeated
    for c, lo, hi in [("valorGlobal", 0, 1e11), ("valorInicial", 0, 1e11), ("anoContrato", 2020, 2026)]:
        bad = sum(1 for v in col(c) if v is not None and not (number(v) is not None and lo <= number(v) <= hi))
        assert got[("expect_column_values_to_be_between", c)].unexpected_count == bad
    bad_set = sum(1 for v in col("tipoPessoa") if v is not None and v not in ("PJ", "PF"))
    assert got[("expect_column_values_to_be_in_set", "tipoPessoa")].unexpected_count == bad_set
    bad_date = sum(1 for v in col("dataAssinatura") if v is not None and not re.search(r"^\d{4}-?\d{2}-?\d{2}", v))
    assert got[("expect_column_values_to_match_regex", "dataAssinatura")].unexpected_count == bad_date
    assert got[("expect_column_to_exist", "niFornecedor")].success is True
    assert len(got) == 15
