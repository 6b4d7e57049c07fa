-- base: _silver, _star
, d AS (
    SELECT CAST(year(data_assinatura) AS INTEGER) AS ano, date_diff('day', data_assinatura, data_publicacao) AS delay
    FROM fact WHERE data_assinatura IS NOT NULL AND data_publicacao IS NOT NULL AND year(data_assinatura) BETWEEN 2021 AND 2026
), g AS (
    SELECT ano, count(*) AS n, CAST(sum(delay) AS HUGEINT) AS s, max(delay) AS mx, count(*) FILTER (WHERE delay > 20) AS late
    FROM d WHERE delay >= 0 GROUP BY ano
)
SELECT ano, n AS total, ((2 * s * 10 + n) // (2 * n)) / 10.0 AS delay_medio, CAST(mx AS INTEGER) AS delay_maximo,
    late AS publicacao_tardia
FROM g ORDER BY ano
