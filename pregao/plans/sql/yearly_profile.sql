-- base: _silver
SELECT CAST(year(data_assinatura) AS INTEGER) AS ano, count(*) AS qtd, CAST(sum(CAST(valor_global AS DECIMAL(38,4))) AS DOUBLE) / 1e9 AS bilhoes,
    CAST(sum(CAST(valor_global AS DECIMAL(38,4))) / count(valor_global) AS DOUBLE) AS media, quantile_cont(valor_global, 0.5) AS mediana
FROM silver WHERE valor_global BETWEEN 1 AND 1e10 AND data_assinatura IS NOT NULL
GROUP BY ALL ORDER BY ano
