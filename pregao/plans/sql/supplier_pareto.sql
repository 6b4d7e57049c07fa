-- base: _silver, _star
, g AS (
    SELECT cnpj_contratada, count(*) AS n, CAST(sum(valor_global) * 100 AS HUGEINT) AS c
    FROM fact WHERE valor_global > 0 GROUP BY cnpj_contratada
    ORDER BY c DESC, cnpj_contratada ASC NULLS LAST LIMIT 20
), r AS (
    SELECT *, row_number() OVER (ORDER BY c DESC, cnpj_contratada ASC NULLS LAST) AS rk,
        sum(c) OVER (ORDER BY c DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acc,
        sum(c) OVER () AS tot
    FROM g
)
SELECT CAST(rk AS INTEGER) AS rank, coalesce(s.nome_contratada, r.cnpj_contratada) AS nome, r.cnpj_contratada, n AS qtd,
    sign(c) * ((2 * abs(c) * 100 + 100000000) // 200000000) / 100.0 AS valor_milhoes,
    ((2 * acc * 10000 + tot) // (2 * tot)) / 100.0 AS pct_acumulado
FROM r LEFT JOIN dim_fornecedores s ON s.cnpj_contratada = r.cnpj_contratada
ORDER BY rank
