"""Schemas of the raw, silver and gold layers.

Column names stay in Portuguese because they are the data contract of the
contracts API and of the stored star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": T.DecimalType(18, 2),
    "decimal(38,2)": T.DecimalType(38, 2),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in columns])


def _pairs(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(", ")]


# Leaf fields of one contract record as the API sends it, in order.
# Nested objects are one level deep.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("numeroControlePNCP", S),
    ("numeroControlePncpCompra", S),
    ("numeroContratoEmpenho", S),
    ("processo", S),
    ("objetoContrato", S),
    ("orgaoEntidade", T.StructType([T.StructField(n, S) for n in ("cnpj", "razaoSocial", "poderId", "esferaId")])),
    ("unidadeOrgao", T.StructType([T.StructField(n, S) for n in ("codigoUnidade", "nomeUnidade", "ufSigla", "municipioNome")])),
    ("tipoContrato", T.StructType([T.StructField(n, S) for n in ("id", "nome")])),
    ("categoriaProcesso", T.StructType([T.StructField(n, S) for n in ("id", "nome")])),
    ("tipoPessoa", S),
    ("niFornecedor", S),
    ("nomeRazaoSocialFornecedor", S),
    ("valorInicial", S),
    ("valorGlobal", S),
    ("valorParcela", S),
    ("valorParcelas", S),
    ("numeroParcelas", S),
    ("dataAssinatura", S),
    ("dataVigenciaInicio", S),
    ("dataVigenciaFim", S),
    ("dataPublicacaoPncp", S),
    ("dataAtualizacao", S),
    ("anoContrato", S),
    ("situacaoContratoId", S),
    ("situacaoContratoNome", S),
    ("sequencialContrato", S),
    ("usuarioNome", S),
    ("informacaoComplementar", S),
]

RECORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])

# Raw record rows: where the record was landed, then the record itself.
LINEAGE_FIELDS = [
    T.StructField("mes_coleta", S),
    T.StructField("pagina", T.IntegerType()),
    T.StructField("posicao", T.IntegerType()),
]
RAW_SCHEMA = T.StructType(LINEAGE_FIELDS + list(RECORD_SCHEMA.fields))

# The 25 snake-case fields lifted out of a record, in silver order.
FLAT_COLUMNS = [
    "id",
    "orgao_entidade_id",
    "orgao_entidade_nome",
    "objeto_contrato",
    "numero_contrato",
    "processo",
    "categoria_processo_id",
    "categoria_processo_nome",
    "cnpj_contratada",
    "nome_contratada",
    "valor_inicial",
    "valor_global",
    "valor_parcelas",
    "data_assinatura",
    "data_vigencia_inicio",
    "data_vigencia_fim",
    "situacao_contrato_id",
    "situacao_contrato_nome",
    "data_publicacao",
    "ni_fornecedor",
    "nome_razao_social_fornecedor",
    "codigo_unidade",
    "nome_unidade",
    "modalidade_id",
    "modalidade_nome",
]

AMOUNT_COLUMNS = ["valor_inicial", "valor_global", "valor_parcelas"]
ID_COLUMNS = ["categoria_processo_id", "situacao_contrato_id", "modalidade_id"]
DATE_COLUMNS = ["data_assinatura", "data_vigencia_inicio", "data_vigencia_fim", "data_publicacao"]
TEXT_COLUMNS = [c for c in FLAT_COLUMNS if c not in AMOUNT_COLUMNS + ID_COLUMNS + DATE_COLUMNS]


def _silver_type(name: str) -> str:
    if name in AMOUNT_COLUMNS:
        return "double"
    if name in ID_COLUMNS:
        return "bigint"
    if name in DATE_COLUMNS:
        return "timestamp_ntz"
    return "string"


SILVER_COLUMNS: list[tuple[str, str]] = [(c, _silver_type(c)) for c in FLAT_COLUMNS] + [
    ("ano_mes_coleta", "string"),
    ("data_coleta", "timestamp_ntz"),
]
SILVER_SCHEMA = struct_of(SILVER_COLUMNS)

FACT_COLUMNS: list[tuple[str, str]] = [
    ("id_contrato", "bigint"),
    ("id_contrato_pncp", "string"),
    ("numero_contrato", "string"),
    ("processo", "string"),
    ("categoria_processo_id", "int"),
    ("categoria_processo", "string"),
    ("orgao_entidade_id", "string"),
    ("cnpj_contratada", "string"),
    ("id_modalidade", "int"),
    ("id_situacao", "int"),
    ("data_assinatura", "date"),
    ("data_vigencia_inicio", "date"),
    ("data_vigencia_fim", "date"),
    ("data_publicacao", "date"),
    ("valor_inicial", "decimal(18,2)"),
    ("valor_global", "decimal(18,2)"),
    ("valor_parcelas", "decimal(18,2)"),
    ("ano_mes_coleta", "string"),
    ("data_carga", "timestamp_ntz"),
    ("usuario_ingestao", "string"),
]
FACT_SCHEMA = struct_of(FACT_COLUMNS)

CALENDAR_SCHEMA = struct_of(
    _pairs(
        "id_data date, dia smallint, mes smallint, nome_mes string, trimestre smallint, "
        "semestre smallint, ano smallint, is_fim_semana boolean"
    )
)
CONTRACT_TYPE_SCHEMA = struct_of(_pairs("id_modalidade int, nome_modalidade string"))
STATUS_SCHEMA = struct_of(_pairs("id_situacao int, nome_situacao string"))
BUYER_SCHEMA = struct_of(
    _pairs("orgao_entidade_id string, nome_orgao string, codigo_unidade string, nome_unidade string")
)
SUPPLIER_SCHEMA = struct_of(
    _pairs("cnpj_contratada string, nome_contratada string, nome_razao_social string, ni_fornecedor string")
)

#: Sums of facts by collection month and by what dashboards group by.
SUMMARY_SCHEMA = struct_of(
    [
        ("ano_mes_coleta", "string"),
        ("ano", "int"),
        ("mes", "int"),
        ("id_modalidade", "int"),
        ("categoria_processo", "string"),
        ("contratos", "bigint"),
        ("valor_total", "decimal(38,2)"),
        ("contratos_positivos", "bigint"),
        ("valor_positivo", "decimal(38,2)"),
    ]
)
