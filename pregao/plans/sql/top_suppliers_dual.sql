-- base: _silver
, g AS (
    SELECT nome_contratada, CAST(sum(CAST(valor_global AS DECIMAL(38,4))) AS DOUBLE) AS valor_total, count(*) AS n_contratos FROM silver
    WHERE data_assinatura IS NOT NULL AND valor_global BETWEEN 1 AND 1e10 AND year(data_assinatura) BETWEEN 2021 AND 2026
        AND nome_contratada <> ''
    GROUP BY nome_contratada
), r AS (
    SELECT 'valor' AS criterio, row_number() OVER (ORDER BY valor_total DESC, nome_contratada) AS posicao, * FROM g
    UNION ALL
    SELECT 'qtd', row_number() OVER (ORDER BY n_contratos DESC, nome_contratada), * FROM g
)
SELECT criterio, CAST(posicao AS INTEGER) AS posicao,
    CASE WHEN length(nome_contratada) <= 35 THEN nome_contratada ELSE left(nome_contratada, 35) || '…' END AS nome,
    valor_total, n_contratos
FROM r WHERE posicao <= 20
