-- base: _silver, _star
, g AS (
    SELECT coalesce(t.nome_modalidade, 'Não informado') AS modalidade, count(*) AS n,
        CAST(sum(f.valor_global) * 100 AS HUGEINT) AS c,
        quantile_cont(CAST(f.valor_global AS DOUBLE), 0.5) AS mediana,
        CAST(min(f.valor_global) AS DOUBLE) AS minimo, CAST(max(f.valor_global) AS DOUBLE) AS maximo
    FROM fact f LEFT JOIN dim_modalidades t ON t.id_modalidade = f.id_modalidade
    WHERE f.valor_global > 0 GROUP BY ALL
)
SELECT modalidade, n AS qtd_contratos, sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 AS media, mediana, minimo, maximo, sign(c) * ((2 * abs(c) * 100 + 100000000000) // 200000000000) / 100.0 AS total_bilhoes
FROM g ORDER BY mediana DESC, modalidade
