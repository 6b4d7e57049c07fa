-- base: _silver, _star
, g AS (
    SELECT orgao_entidade_id, count(*) AS n, CAST(sum(valor_global) * 100 AS HUGEINT) AS c
    FROM fact WHERE valor_global > 0 GROUP BY orgao_entidade_id
)
SELECT coalesce(b.nome_orgao, g.orgao_entidade_id) AS orgao, coalesce(b.nome_unidade, '') AS unidade,
    n AS qtd_contratos, sign(c) * ((2 * abs(c) * 10000 + 100000000000) // 200000000000) / 10000.0 AS valor_bilhoes, sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 AS ticket_medio
FROM g LEFT JOIN dim_orgaos b ON b.orgao_entidade_id = g.orgao_entidade_id
ORDER BY valor_bilhoes DESC, g.orgao_entidade_id ASC NULLS LAST
LIMIT 10
