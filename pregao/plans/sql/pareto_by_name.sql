-- base: _silver, _star
, g AS (
    SELECT coalesce(s.nome_contratada, f.cnpj_contratada, 'NÃO IDENTIFICADO') AS label, sum(f.valor_global) AS s
    FROM fact f LEFT JOIN dim_fornecedores s ON s.cnpj_contratada = f.cnpj_contratada
    WHERE f.valor_global > 0 GROUP BY ALL
    ORDER BY s DESC, label LIMIT 15
)
SELECT CAST(row_number() OVER (ORDER BY s DESC, label) AS INTEGER) AS posicao, left(label, 30) AS nome,
    CAST(s AS DOUBLE) / 1e6 AS valor_milhoes,
    CAST(sum(s) OVER (ORDER BY s DESC, label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) * 100 / CAST(sum(s) OVER () AS DOUBLE) AS pct_acumulado
FROM g ORDER BY posicao
