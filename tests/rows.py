"""Builders for raw contract rows used by the tests (all values are made up)."""

from pregao.schemas import RAW_SCHEMA

FIELDS = [f.name for f in RAW_SCHEMA.fields]


def record(mes="2024_01", pagina=1, posicao=0, **kw):
    row = {f: None for f in FIELDS}
    row.update(mes_coleta=mes, pagina=pagina, posicao=posicao)
    row.update(kw)
    return row


def raw_frame(spark, records):
    return spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in records], RAW_SCHEMA)
