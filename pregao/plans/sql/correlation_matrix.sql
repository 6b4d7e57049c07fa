-- base: _silver
, v AS (
    SELECT valor_global, log10(greatest(valor_global, 1.0)) AS log_valor, CAST(month(data_assinatura) AS DOUBLE) AS mes,
        CAST(quarter(data_assinatura) AS DOUBLE) AS trimestre, CAST(year(data_assinatura) AS DOUBLE) AS ano_num
    FROM silver
    WHERE data_assinatura IS NOT NULL AND valor_global BETWEEN 1 AND 1e10 AND year(data_assinatura) BETWEEN 2021 AND 2026
)
SELECT * FROM (
    SELECT 'log_valor' AS var_a, 'valor_global' AS var_b, corr(log_valor, valor_global) AS correlacao FROM v
    UNION ALL SELECT 'mes', 'valor_global', corr(mes, valor_global) FROM v
    UNION ALL SELECT 'mes', 'log_valor', corr(mes, log_valor) FROM v
    UNION ALL SELECT 'trimestre', 'valor_global', corr(trimestre, valor_global) FROM v
    UNION ALL SELECT 'trimestre', 'log_valor', corr(trimestre, log_valor) FROM v
    UNION ALL SELECT 'trimestre', 'mes', corr(trimestre, mes) FROM v
    UNION ALL SELECT 'ano_num', 'valor_global', corr(ano_num, valor_global) FROM v
    UNION ALL SELECT 'ano_num', 'log_valor', corr(ano_num, log_valor) FROM v
    UNION ALL SELECT 'ano_num', 'mes', corr(ano_num, mes) FROM v
    UNION ALL SELECT 'ano_num', 'trimestre', corr(ano_num, trimestre) FROM v
)
