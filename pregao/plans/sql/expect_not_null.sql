SELECT 'expect_column_values_to_not_be_null' AS rule, 'numeroControlePNCP' AS column, count(*) AS element_count,
    count(*) FILTER (WHERE id IS NULL) AS missing_count, count(*) FILTER (WHERE id IS NULL) AS unexpected_count,
    CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE id IS NULL) * 100.0 / count(*) ELSE 0.0 END AS unexpected_percent,
    count(*) FILTER (WHERE id IS NULL) = 0 AS success
FROM (SELECT CASE WHEN numeroControlePNCP IS NULL OR numeroControlePNCP = '' THEN numeroControlePncpCompra ELSE numeroControlePNCP END AS id FROM contratos_bronze)
