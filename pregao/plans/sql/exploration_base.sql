-- base: _silver
SELECT *, CAST(year(data_assinatura) AS INTEGER) AS ano, CAST(date_trunc('month', data_assinatura) AS DATE) AS mes_ano
FROM silver
WHERE data_assinatura IS NOT NULL AND valor_global BETWEEN 1 AND 1e10 AND year(data_assinatura) BETWEEN 2021 AND 2026
