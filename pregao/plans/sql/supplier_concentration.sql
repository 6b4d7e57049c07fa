-- base: _silver, _star
, s AS (
    SELECT orgao_entidade_id, CAST(year(data_assinatura) AS INTEGER) AS ano, cnpj_contratada,
        count(*) AS n, CAST(sum(valor_global) * 100 AS HUGEINT) AS c
    FROM fact WHERE valor_global > 0 AND data_assinatura IS NOT NULL AND cnpj_contratada IS NOT NULL
    GROUP BY ALL
), b AS (
    SELECT orgao_entidade_id, ano, sum(n) AS n, count(*) AS f, sum(c) AS t, sum(c * c) AS sq, max(c) AS top
    FROM s GROUP BY ALL
)
SELECT b.orgao_entidade_id, o.nome_orgao, b.ano, CAST(b.n AS BIGINT) AS qtd_contratos, b.f AS n_fornecedores,
    ((2 * sq * 1000000 + t * t) // (2 * t * t)) / 100.0 AS hhi,
    ((2 * top * 10000 + t) // (2 * t)) / 100.0 AS maior_pct
FROM b LEFT JOIN dim_orgaos o ON o.orgao_entidade_id = b.orgao_entidade_id
ORDER BY b.orgao_entidade_id, b.ano
