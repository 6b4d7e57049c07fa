-- base: _silver
SELECT count(*) AS n, CAST(sum(CAST(valor_global AS DECIMAL(38,4))) AS DOUBLE) / 1e9 AS soma_bilhoes, CAST(sum(CAST(valor_global AS DECIMAL(38,4))) / count(valor_global) AS DOUBLE) AS media, stddev_samp(valor_global) AS desvio,
    min(valor_global) AS minimo, max(valor_global) AS maximo,
    quantile_cont(valor_global, 0.01) AS p1, quantile_cont(valor_global, 0.05) AS p5,
    quantile_cont(valor_global, 0.25) AS p25, quantile_cont(valor_global, 0.5) AS p50,
    quantile_cont(valor_global, 0.75) AS p75, quantile_cont(valor_global, 0.95) AS p95,
    quantile_cont(valor_global, 0.99) AS p99
FROM silver WHERE valor_global BETWEEN 1 AND 1e10
