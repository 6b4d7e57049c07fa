SELECT 'expect_column_values_to_match_regex' AS rule, 'orgaoEntidade_cnpj' AS column, count(*) AS element_count, count(*) FILTER (WHERE x IS NULL) AS missing_count,
    count(*) FILTER (WHERE x IS NOT NULL AND NOT (regexp_matches(x, '^\d{14}$'))) AS unexpected_count,
    CASE WHEN count(x) > 0 THEN count(*) FILTER (WHERE x IS NOT NULL AND NOT (regexp_matches(x, '^\d{14}$'))) * 100.0 / count(x) ELSE 0.0 END AS unexpected_percent,
    count(x) = 0 OR count(*) FILTER (WHERE x IS NOT NULL AND NOT (regexp_matches(x, '^\d{14}$'))) <= (1 - 1) * count(x) AS success
FROM (SELECT orgaoEntidade.cnpj AS x FROM contratos_bronze)
