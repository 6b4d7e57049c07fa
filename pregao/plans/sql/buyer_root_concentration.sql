-- base: _silver, _star
, g AS (
    SELECT left(f.orgao_entidade_id, 8) AS cnpj_raiz, b.nome_orgao, count(*) AS n,
        CAST(sum(f.valor_global) * 100 AS HUGEINT) AS c, count(DISTINCT f.cnpj_contratada) AS fd
    FROM fact f JOIN dim_orgaos b ON b.orgao_entidade_id = f.orgao_entidade_id
    WHERE f.valor_global > 0 GROUP BY ALL
)
SELECT cnpj_raiz, nome_orgao, n AS total_contratos, sign(c) * ((2 * abs(c) * 100 + 100000000000) // 200000000000) / 100.0 AS total_bilhoes, fd AS fornecedores_distintos
FROM g ORDER BY total_bilhoes DESC, cnpj_raiz, nome_orgao LIMIT 15
