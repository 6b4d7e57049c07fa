-- base: _silver, _star
, g AS (
    SELECT CAST(year(data_assinatura) AS INTEGER) AS ano, CAST(month(data_assinatura) AS INTEGER) AS mes,
        count(*) AS n, CAST(sum(valor_global) * 100 AS HUGEINT) AS c
    FROM fact WHERE valor_global > 0 AND data_assinatura IS NOT NULL AND year(data_assinatura) BETWEEN 2021 AND 2025
    GROUP BY ALL
)
SELECT ano, mes, n AS qtd_contratos, sign(c) * ((2 * abs(c) * 100 + 100000000) // 200000000) / 100.0 AS valor_milhoes, sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 AS valor_medio FROM g ORDER BY ano, mes
