WITH v AS (
    SELECT CASE WHEN numeroControlePNCP IS NULL OR numeroControlePNCP = '' THEN numeroControlePncpCompra ELSE numeroControlePNCP END AS x
    FROM contratos_bronze
)
SELECT 'expect_column_values_to_be_unique' AS rule, 'numeroControlePNCP' AS column, count(*) AS element_count,
    count(*) FILTER (WHERE x IS NULL) AS missing_count, u AS unexpected_count,
    CASE WHEN count(x) > 0 THEN u * 100.0 / count(x) ELSE 0.0 END AS unexpected_percent,
    count(x) = 0 OR u = 0 AS success
FROM v, (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS u FROM (SELECT x, count(*) AS c FROM v WHERE x IS NOT NULL GROUP BY x HAVING count(*) > 1))
GROUP BY u
