-- base: _silver, _star
, g AS (
    SELECT b.nome_orgao, count(*) AS n, CAST(sum(f.valor_global) * 100 AS HUGEINT) AS c,
        min(f.data_assinatura) AS d0, max(f.data_assinatura) AS d1
    FROM fact f JOIN dim_orgaos b ON b.orgao_entidade_id = f.orgao_entidade_id
    WHERE f.valor_global > 0 AND (b.nome_orgao ILIKE '%universidade%' OR b.nome_orgao ILIKE '%instituto federal%'
        OR b.nome_orgao ILIKE '%CEFET%' OR b.nome_orgao ILIKE '%centro universitário%')
    GROUP BY b.nome_orgao
)
SELECT nome_orgao, n AS qtd_contratos, sign(c) * ((2 * abs(c) * 100 + 100000000) // 200000000) / 100.0 AS valor_milhoes, sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 AS valor_medio,
    d0 AS primeiro_contrato, d1 AS ultimo_contrato
FROM g ORDER BY valor_milhoes DESC, nome_orgao LIMIT 20
