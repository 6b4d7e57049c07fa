-- base: _silver, _star
, g AS (
    SELECT CAST(year(data_assinatura) AS INTEGER) AS ano, count(*) AS n, CAST(sum(valor_global) * 100 AS HUGEINT) AS c,
        count(*) FILTER (WHERE data_vigencia_fim > DATE '2026-03-21') AS na,
        CAST(sum(valor_global) FILTER (WHERE data_vigencia_fim > DATE '2026-03-21') * 100 AS HUGEINT) AS ca
    FROM fact WHERE valor_global > 0 AND data_assinatura IS NOT NULL GROUP BY ALL
)
SELECT ano, n AS qtd_total, sign(c) * ((2 * abs(c) * 10000 + 100000000000) // 200000000000) / 10000.0 AS valor_bilhoes, na AS contratos_ativos,
    coalesce(sign(ca) * ((2 * abs(ca) * 10000 + 100000000000) // 200000000000) / 10000.0, 0.0) AS valor_ativo_bilhoes
FROM g ORDER BY ano DESC
