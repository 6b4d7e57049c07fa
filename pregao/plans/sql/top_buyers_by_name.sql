-- base: _silver, _star
, g AS (
    SELECT coalesce(b.nome_orgao, f.orgao_entidade_id, 'ÓRGÃO N/I') AS label, CAST(sum(f.valor_global) * 100 AS HUGEINT) AS c
    FROM fact f LEFT JOIN dim_orgaos b ON b.orgao_entidade_id = f.orgao_entidade_id
    WHERE f.valor_global > 0 GROUP BY ALL
)
SELECT left(label, 40) AS orgao, sign(c) * ((2 * abs(c) * 100 + 100000000000) // 200000000000) / 100.0 AS valor_bilhoes FROM g ORDER BY valor_bilhoes DESC, label LIMIT 10
