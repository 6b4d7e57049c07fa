WITH v AS (
    SELECT CASE WHEN numeroControlePNCP IS NULL OR numeroControlePNCP = '' THEN numeroControlePncpCompra ELSE numeroControlePNCP END AS numeroControlePNCP,
        orgaoEntidade.cnpj AS orgaoEntidade_cnpj, valorGlobal, tipoPessoa, anoContrato
    FROM contratos_bronze
    WHERE mes_coleta IN (SELECT DISTINCT mes_coleta FROM contratos_bronze ORDER BY mes_coleta DESC LIMIT 66)
)
SELECT 'expect_column_values_to_not_be_null' AS rule, 'numeroControlePNCP' AS column, count(*) AS element_count, count(*) FILTER (WHERE x IS NULL) AS missing_count,
    count(*) FILTER (WHERE x IS NULL) AS unexpected_count,
    CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE x IS NULL) * 100.0 / count(*) ELSE 0.0 END AS unexpected_percent,
    count(*) FILTER (WHERE x IS NULL) = 0 AS success
FROM (SELECT numeroControlePNCP AS x FROM v)
UNION ALL
SELECT 'expect_column_values_to_match_regex', 'orgaoEntidade_cnpj', count(*), count(*) FILTER (WHERE x IS NULL), count(*) FILTER (WHERE x IS NOT NULL AND NOT (regexp_matches(x, '^\d{14}$'))),
    CASE WHEN count(x) > 0 THEN count(*) FILTER (WHERE x IS NOT NULL AND NOT (regexp_matches(x, '^\d{14}$'))) * 100.0 / count(x) ELSE 0.0 END,
    count(x) = 0 OR count(*) FILTER (WHERE x IS NOT NULL AND NOT (regexp_matches(x, '^\d{14}$'))) <= (1 - 0.95) * count(x)
FROM (SELECT orgaoEntidade_cnpj AS x FROM v)
UNION ALL
SELECT 'expect_column_values_to_be_between', 'valorGlobal', count(*), count(*) FILTER (WHERE x IS NULL), count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 0 AND 2e10, false))),
    CASE WHEN count(x) > 0 THEN count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 0 AND 2e10, false))) * 100.0 / count(x) ELSE 0.0 END,
    count(x) = 0 OR count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 0 AND 2e10, false))) <= (1 - 0.99) * count(x)
FROM (SELECT valorGlobal AS x FROM v)
UNION ALL
SELECT 'expect_column_values_to_be_in_set', 'tipoPessoa', count(*), count(*) FILTER (WHERE x IS NULL), count(*) FILTER (WHERE x IS NOT NULL AND NOT (x IN ('PJ', 'PF'))),
    CASE WHEN count(x) > 0 THEN count(*) FILTER (WHERE x IS NOT NULL AND NOT (x IN ('PJ', 'PF'))) * 100.0 / count(x) ELSE 0.0 END,
    count(x) = 0 OR count(*) FILTER (WHERE x IS NOT NULL AND NOT (x IN ('PJ', 'PF'))) <= (1 - 1) * count(x)
FROM (SELECT tipoPessoa AS x FROM v)
UNION ALL
SELECT 'expect_column_values_to_be_between', 'anoContrato', count(*), count(*) FILTER (WHERE x IS NULL), count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 2020 AND 2026, false))),
    CASE WHEN count(x) > 0 THEN count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 2020 AND 2026, false))) * 100.0 / count(x) ELSE 0.0 END,
    count(x) = 0 OR count(*) FILTER (WHERE x IS NOT NULL AND NOT (coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) BETWEEN 2020 AND 2026, false))) <= (1 - 1) * count(x)
FROM (SELECT anoContrato AS x FROM v)
