-- base: _silver, _star
, g AS (
    SELECT CAST(year(data_assinatura) AS INTEGER) AS ano, categoria_processo, count(*) AS n,
        CAST(sum(valor_global) * 100 AS HUGEINT) AS c
    FROM fact WHERE valor_global > 0 AND data_assinatura IS NOT NULL AND categoria_processo IS NOT NULL
        AND year(data_assinatura) BETWEEN 2021 AND 2026
    GROUP BY ALL
)
SELECT ano, categoria_processo, n AS qtd, sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 AS ticket_medio, sign(c) * ((2 * abs(c) * 100 + 100000000000) // 200000000000) / 100.0 AS total_bilhoes
FROM g ORDER BY categoria_processo, ano
