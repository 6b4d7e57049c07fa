WITH v AS (
    SELECT DISTINCT mes_coleta, pagina, posicao,
        CASE WHEN numeroControlePNCP IS NULL OR numeroControlePNCP = '' THEN numeroControlePncpCompra ELSE numeroControlePNCP END AS numeroControlePNCP,
        orgaoEntidade.cnpj AS cnpj, valorGlobal, tipoPessoa, anoContrato
    FROM contratos_bronze
), broken AS (
    SELECT mes_coleta, pagina, posicao, numeroControlePNCP, list_filter([
        CASE WHEN numeroControlePNCP IS NULL THEN 'numeroControlePNCP' END,
        CASE WHEN NOT regexp_matches(cnpj, '^\d{14}$') THEN 'orgaoEntidade_cnpj' END,
        CASE WHEN valorGlobal IS NOT NULL AND NOT coalesce(regexp_full_match(valorGlobal, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(valorGlobal AS DOUBLE)) AND TRY_CAST(valorGlobal AS DOUBLE) BETWEEN 0 AND 2e10, false) THEN 'valorGlobal' END,
        CASE WHEN tipoPessoa NOT IN ('PJ', 'PF') THEN 'tipoPessoa' END,
        CASE WHEN anoContrato IS NOT NULL AND NOT coalesce(regexp_full_match(anoContrato, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(anoContrato AS DOUBLE)) AND TRY_CAST(anoContrato AS DOUBLE) BETWEEN 2020 AND 2026, false) THEN 'anoContrato' END
    ], lambda x: x IS NOT NULL) AS regras FROM v
)
SELECT * FROM broken WHERE len(regras) > 0
