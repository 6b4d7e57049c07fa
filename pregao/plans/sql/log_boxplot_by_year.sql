-- base: _silver
, v AS (
    SELECT CAST(year(data_assinatura) AS INTEGER) AS ano, log10(greatest(valor_global, 1.0)) AS x, valor_global
    FROM silver
    WHERE data_assinatura IS NOT NULL AND valor_global BETWEEN 1 AND 1e10 AND year(data_assinatura) BETWEEN 2021 AND 2026
), q AS (
    SELECT ano, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3,
        quantile_cont(valor_global, 0.5) AS mediana_valor
    FROM v GROUP BY ano
)
SELECT q.ano, q.n, q.q1, q.mediana, q.q3,
    min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_baixo,
    max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_alto,
    count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1)) AS outliers_baixo,
    count(*) FILTER (WHERE x > q3 + 1.5 * (q3 - q1)) AS outliers_alto,
    q.mediana_valor
FROM q JOIN v USING (ano) GROUP BY ALL ORDER BY ano
