-- base: _silver
SELECT ano_mes_coleta, count(*) AS qtd, CAST(sum(CAST(valor_global AS DECIMAL(38,4))) AS DOUBLE) AS valor_total
FROM silver WHERE valor_global > 0 GROUP BY ano_mes_coleta
