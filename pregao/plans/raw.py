"""Raw contract records: page scan, flattening, the validation view and month selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.schemas import RAW_SCHEMA, RECORD_SCHEMA

# A JSON object key followed by a number. Strings are matched whole with
# escapes, so text inside a string value never matches; the number is then
# wrapped in quotes so the parser keeps its text exactly as written.
_KEY_THEN_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:\s*+)(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)'


def _numbers_as_text(body):
    return F.regexp_replace(body, _KEY_THEN_NUMBER, '$1"$2"')


def page_record_count(body) -> "F.Column":
    """Number of elements when the whole text is one JSON array, else NULL.

    The parser stops after the first value, so anything behind it would go
    unseen. Inside another array, text after the first value is an error, and
    a second value makes that array longer than one.
    """
    wrapped = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(wrapped == 1, F.json_array_length(body))


def raw_page_scan(pages: DataFrame) -> DataFrame:
    """One raw record row per element of each landed page that is a JSON array.

    Empty, truncated, invalid or non-array files give no rows. Elements that
    are not objects give a row of NULL fields. Leaves stay text as sent.
    """
    quoted = _numbers_as_text(F.col("conteudo"))
    whole = F.from_json(quoted, T.ArrayType(RECORD_SCHEMA))
    by_element = F.transform(
        F.from_json(quoted, T.ArrayType(T.StringType())), lambda e: F.from_json(e, RECORD_SCHEMA)
    )
    records = F.coalesce(whole, by_element)
    exploded = (
        pages.where(page_record_count(F.col("conteudo")) > 0)
        .select("mes_coleta", "pagina", F.posexplode(records).alias("posicao", "r"))
    )
    return exploded.select(
        "mes_coleta",
        F.col("pagina").cast("int").alias("pagina"),
        F.col("posicao").cast("int").alias("posicao"),
        *[F.col(f"r.{f.name}").alias(f.name) for f in RECORD_SCHEMA.fields],
    )


def _fallback_id():
    primary = F.col("numeroControlePNCP")
    return F.when(primary.isNull() | (primary == ""), F.col("numeroControlePncpCompra")).otherwise(primary)


def flatten_records(raw: DataFrame) -> DataFrame:
    """Lift nested fields and rename to the 25 snake-case names, keeping lineage.

    No trimming or typing: values are the raw text. The supplier tax id is
    kept only for companies (tipoPessoa exactly 'PJ').
    """
    c = F.col
    return raw.select(
        "mes_coleta",
        "pagina",
        "posicao",
        _fallback_id().alias("id"),
        c("orgaoEntidade.cnpj").alias("orgao_entidade_id"),
        c("orgaoEntidade.razaoSocial").alias("orgao_entidade_nome"),
        c("objetoContrato").alias("objeto_contrato"),
        c("numeroContratoEmpenho").alias("numero_contrato"),
        c("processo"),
        c("categoriaProcesso.id").alias("categoria_processo_id"),
        c("categoriaProcesso.nome").alias("categoria_processo_nome"),
        F.when(c("tipoPessoa") == "PJ", c("niFornecedor")).alias("cnpj_contratada"),
        c("nomeRazaoSocialFornecedor").alias("nome_contratada"),
        c("valorInicial").alias("valor_inicial"),
        c("valorGlobal").alias("valor_global"),
        F.coalesce(c("valorParcela"), c("valorParcelas")).alias("valor_parcelas"),
        c("dataAssinatura").alias("data_assinatura"),
        c("dataVigenciaInicio").alias("data_vigencia_inicio"),
        c("dataVigenciaFim").alias("data_vigencia_fim"),
        c("situacaoContratoId").alias("situacao_contrato_id"),
        c("situacaoContratoNome").alias("situacao_contrato_nome"),
        c("dataPublicacaoPncp").alias("data_publicacao"),
        c("niFornecedor").alias("ni_fornecedor"),
        c("nomeRazaoSocialFornecedor").alias("nome_razao_social_fornecedor"),
        c("unidadeOrgao.codigoUnidade").alias("codigo_unidade"),
        c("unidadeOrgao.nomeUnidade").alias("nome_unidade"),
        c("tipoContrato.id").alias("modalidade_id"),
        c("tipoContrato.nome").alias("modalidade_nome"),
    )


VALIDATION_COLUMNS = [
    "numeroControlePNCP",
    "orgaoEntidade_cnpj",
    "orgaoEntidade_razaoSocial",
    "unidadeOrgao_ufSigla",
    "valorGlobal",
    "valorInicial",
    "dataAssinatura",
    "tipoPessoa",
    "esferaId",
    "anoContrato",
]


def validation_columns(extended: bool = False) -> "list[F.Column]":
    """The columns of the validation view, as expressions over raw records."""
    c = F.col
    cols = [
        _fallback_id().alias("numeroControlePNCP"),
        c("orgaoEntidade.cnpj").alias("orgaoEntidade_cnpj"),
        c("orgaoEntidade.razaoSocial").alias("orgaoEntidade_razaoSocial"),
        c("unidadeOrgao.ufSigla").alias("unidadeOrgao_ufSigla"),
        c("valorGlobal"),
        c("valorInicial"),
        c("dataAssinatura"),
        c("tipoPessoa"),
        c("orgaoEntidade.esferaId").alias("esferaId"),
        c("anoContrato"),
    ]
    if extended:
        cols += [
            c("niFornecedor"),
            c("dataPublicacaoPncp"),
            c("tipoContrato.nome").alias("tipoContrato_nome"),
            c("categoriaProcesso.nome").alias("categoriaProcesso_nome"),
        ]
    return cols


def validation_view(raw: DataFrame, extended: bool = False) -> DataFrame:
    """Uncleaned flat view that the bronze rules check; repeats kept.

    The extended view adds the four columns of the fifteen-rule suite.
    """
    return raw.select(*validation_columns(extended))


def latest_months(raw: DataFrame, n: int | None) -> DataFrame:
    """The n greatest distinct collection months ('YYYY_MM' text order), one row each."""
    months = raw.select("mes_coleta").distinct()
    if n is None:
        return months
    return months.orderBy(F.col("mes_coleta").desc()).limit(n)


def recent_months_scan(raw: DataFrame, n: int | None = 3) -> DataFrame:
    """Raw rows of the last n collection months present, or all rows when n is None.

    The month list has one row per collection month, so it is broadcast and
    the scan is filtered by a semi-join (which also prunes month partitions
    of a partitioned source).
    """
    if n is not None and n < 1:
        raise ValueError("n must be a positive integer or None")
    if n is None:
        return raw
    return raw.join(F.broadcast(latest_months(raw, n)), "mes_coleta", "left_semi").select(
        *[f.name for f in RAW_SCHEMA.fields]
    )
