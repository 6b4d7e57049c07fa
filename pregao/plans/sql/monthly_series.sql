-- base: _silver
SELECT CAST(date_trunc('month', data_assinatura) AS DATE) AS mes_ano, CAST(sum(CAST(valor_global AS DECIMAL(38,4))) AS DOUBLE) AS valor_total, count(*) AS n_contratos
FROM silver
WHERE data_assinatura IS NOT NULL AND valor_global BETWEEN 1 AND 1e10 AND year(data_assinatura) BETWEEN 2021 AND 2026
GROUP BY ALL ORDER BY mes_ano
