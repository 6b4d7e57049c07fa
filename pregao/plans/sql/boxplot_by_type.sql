-- base: _silver, _star
, v AS (
    SELECT coalesce(t.nome_modalidade, 'N/I') AS modalidade, CAST(f.valor_global AS DOUBLE) AS x
    FROM fact f LEFT JOIN dim_modalidades t ON t.id_modalidade = f.id_modalidade
    WHERE f.valor_global BETWEEN 10 AND 1e7
), q AS (
    SELECT modalidade, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY modalidade
)
SELECT q.modalidade, q.n, q.q1, q.mediana, q.q3,
    min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_baixo,
    max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_alto,
    count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1)) AS outliers_baixo,
    count(*) FILTER (WHERE x > q3 + 1.5 * (q3 - q1)) AS outliers_alto
FROM q JOIN v USING (modalidade) GROUP BY ALL
