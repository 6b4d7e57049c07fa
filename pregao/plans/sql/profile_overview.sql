-- base: _silver
SELECT count(*) AS total_linhas,
    count(*) FILTER (WHERE valor_global BETWEEN 1 AND 1e10) AS linhas_filtradas,
    count(*) - count(*) FILTER (WHERE valor_global BETWEEN 1 AND 1e10) AS descartadas,
    ((2 * (count(*) - count(*) FILTER (WHERE valor_global BETWEEN 1 AND 1e10)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS pct_descartadas,
    strftime(min(data_assinatura) FILTER (WHERE valor_global BETWEEN 1 AND 1e10), '%Y-%m') AS primeiro_mes,
    strftime(max(data_assinatura) FILTER (WHERE valor_global BETWEEN 1 AND 1e10), '%Y-%m') AS ultimo_mes,
    count(DISTINCT ano_mes_coleta) AS meses
FROM silver
