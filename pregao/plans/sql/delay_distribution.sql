-- base: _silver, _star
, d AS (
    SELECT CAST(year(data_assinatura) AS INTEGER) AS ano, CAST(date_diff('day', data_assinatura, data_publicacao) AS INTEGER) AS delay
    FROM fact WHERE data_publicacao IS NOT NULL AND year(data_assinatura) BETWEEN 2021 AND 2026
), g AS (SELECT ano, delay, count(*) AS qtd FROM d WHERE delay BETWEEN 0 AND 180 GROUP BY ALL)
SELECT ano, delay, qtd, qtd * 100.0 / sum(qtd) OVER (PARTITION BY ano) AS pct_ano FROM g ORDER BY ano, delay
