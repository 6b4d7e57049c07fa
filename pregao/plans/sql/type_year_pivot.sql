-- base: _silver, _star
, rows AS (
    SELECT CAST(year(f.data_assinatura) AS INTEGER) AS ano, coalesce(t.nome_modalidade, 'N/I') AS modalidade, f.valor_global
    FROM fact f LEFT JOIN dim_modalidades t ON t.id_modalidade = f.id_modalidade
    WHERE f.valor_global > 0 AND year(f.data_assinatura) BETWEEN 2021 AND 2026
), g AS (
    SELECT ano, modalidade, CAST(sum(valor_global) * 100 AS HUGEINT) AS c FROM rows GROUP BY ALL
), grid AS (
    SELECT y.ano, m.modalidade FROM (SELECT DISTINCT ano FROM rows) y, (SELECT DISTINCT modalidade FROM rows) m
)
SELECT grid.ano, grid.modalidade, coalesce(sign(c) * ((2 * abs(c) * 10000 + 100000000000) // 200000000000) / 10000.0, 0.0) AS valor_bilhoes
FROM grid LEFT JOIN g USING (ano, modalidade)
