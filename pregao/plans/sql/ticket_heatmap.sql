-- base: _silver, _star
SELECT left(coalesce(categoria_processo, 'N/I'), 20) AS categoria, CAST(year(data_assinatura) AS INTEGER) AS ano,
    CAST(sum(valor_global) AS DOUBLE) / count(valor_global) / 1000 AS ticket_mil
FROM fact WHERE data_assinatura BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
GROUP BY ALL HAVING count(valor_global) > 0 ORDER BY categoria, ano
