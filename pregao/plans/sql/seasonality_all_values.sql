-- base: _silver, _star
SELECT CAST(year(data_assinatura) AS INTEGER) AS ano, CAST(month(data_assinatura) AS INTEGER) AS mes,
    CAST(sum(valor_global) AS DOUBLE) / 1e6 AS valor_milhoes, count(*) AS qtd
FROM fact WHERE data_assinatura IS NOT NULL AND year(data_assinatura) BETWEEN 2021 AND 2026
GROUP BY ALL ORDER BY ano, mes
