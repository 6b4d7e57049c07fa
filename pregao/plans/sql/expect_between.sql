SELECT 'expect_column_values_to_be_between' AS rule, 'valorGlobal' AS column, count(*) AS element_count, count(*) FILTER (WHERE x IS NULL) AS missing_count,
    count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 0 AND 2e10, false))) AS unexpected_count,
    CASE WHEN count(x) > 0 THEN count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 0 AND 2e10, false))) * 100.0 / count(x) ELSE 0.0 END AS unexpected_percent,
    count(x) = 0 OR count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 0 AND 2e10, false))) <= (1 - 1) * count(x) AS success
FROM (SELECT valorGlobal AS x FROM contratos_bronze)
