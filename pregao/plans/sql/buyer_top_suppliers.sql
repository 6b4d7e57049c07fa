-- base: _silver, _star
, g AS (
    SELECT coalesce(s.nome_contratada, f.cnpj_contratada, 'N/I') AS label, sum(f.valor_global) AS s, count(*) AS qtd
    FROM fact f JOIN dim_orgaos b ON b.orgao_entidade_id = f.orgao_entidade_id
    LEFT JOIN dim_fornecedores s ON s.cnpj_contratada = f.cnpj_contratada
    WHERE b.nome_orgao ILIKE '%Universidade%S%o%Paulo%'
    GROUP BY ALL
)
SELECT left(label, 35) AS fornecedor, CAST(s AS DOUBLE) / 1e6 AS valor_milhoes, qtd
FROM g ORDER BY s DESC NULLS LAST, label LIMIT 10
