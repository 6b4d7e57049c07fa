-- base: _silver
SELECT modalidade_nome, count(*) AS qtd, CAST(sum(CAST(valor_global AS DECIMAL(38,4))) AS DOUBLE) / 1e9 AS bilhoes
FROM silver WHERE valor_global BETWEEN 1 AND 1e10
GROUP BY modalidade_nome ORDER BY qtd DESC, modalidade_nome LIMIT 10
