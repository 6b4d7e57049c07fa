SELECT 'expect_column_values_to_be_in_set' AS rule, 'tipoPessoa' AS column, count(*) AS element_count, count(*) FILTER (WHERE x IS NULL) AS missing_count,
    count(*) FILTER (WHERE x IS NOT NULL AND NOT (x IN ('PJ', 'PF'))) AS unexpected_count,
    CASE WHEN count(x) > 0 THEN count(*) FILTER (WHERE x IS NOT NULL AND NOT (x IN ('PJ', 'PF'))) * 100.0 / count(x) ELSE 0.0 END AS unexpected_percent,
    count(x) = 0 OR count(*) FILTER (WHERE x IS NOT NULL AND NOT (x IN ('PJ', 'PF'))) <= (1 - 1) * count(x) AS success
FROM (SELECT tipoPessoa AS x FROM contratos_bronze)
