-- base: _silver
SELECT r.ano_mes_coleta, r.lidos,
    r.lidos - coalesce(k.kept, 0) AS duplicados,
    coalesce(k.over, 0) AS acima_teto,
    coalesce(k.kept, 0) - coalesce(k.over, 0) AS gravados
FROM (SELECT replace(mes_coleta, '_', '') AS ano_mes_coleta, count(*) AS lidos FROM contratos_bronze GROUP BY 1) r
LEFT JOIN (
    SELECT replace(mes_coleta, '_', '') AS ano_mes_coleta, count(*) AS kept, count(*) FILTER (WHERE valor_global > 1e10) AS over
    FROM typed GROUP BY 1
) k USING (ano_mes_coleta)
