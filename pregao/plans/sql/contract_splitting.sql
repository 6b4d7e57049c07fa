-- base: _silver, _star
SELECT f.cnpj_contratada, s.nome_contratada, b.nome_orgao, f.ano_mes_coleta AS ano_mes,
    count(*) AS qtd_contratos_mes, CAST(sum(f.valor_global) AS DECIMAL(38,2)) AS valor_total_mes
FROM fact f
LEFT JOIN dim_fornecedores s ON s.cnpj_contratada = f.cnpj_contratada
LEFT JOIN dim_orgaos b ON b.orgao_entidade_id = f.orgao_entidade_id
WHERE f.valor_global > 0 AND f.cnpj_contratada IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
ORDER BY qtd_contratos_mes DESC, f.cnpj_contratada NULLS LAST, b.nome_orgao NULLS LAST, ano_mes NULLS LAST
LIMIT 50
