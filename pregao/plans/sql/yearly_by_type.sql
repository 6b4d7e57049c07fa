-- base: _silver, _star
, g AS (
    SELECT CAST(year(f.data_assinatura) AS INTEGER) AS ano, coalesce(t.nome_modalidade, 'Não informado') AS modalidade,
        count(*) AS n, CAST(sum(f.valor_global) * 100 AS HUGEINT) AS c
    FROM fact f LEFT JOIN dim_modalidades t ON t.id_modalidade = f.id_modalidade
    WHERE f.valor_global > 0 AND f.data_assinatura IS NOT NULL AND year(f.data_assinatura) BETWEEN 2021 AND 2026
    GROUP BY ALL
)
SELECT ano, modalidade, n AS qtd_contratos, sign(c) * ((2 * abs(c) * 10000 + 100000000000) // 200000000000) / 10000.0 AS valor_bilhoes, sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 AS valor_medio
FROM g ORDER BY ano, valor_bilhoes DESC, modalidade
