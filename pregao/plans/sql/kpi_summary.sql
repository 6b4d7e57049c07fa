-- base: _silver, _star
, agg AS (
    SELECT count(*) AS n, CAST(sum(valor_global) * 100 AS HUGEINT) AS c,
        count(DISTINCT cnpj_contratada) AS f, count(DISTINCT orgao_entidade_id) AS o,
        min(data_assinatura) AS d0, max(data_assinatura) AS d1
    FROM fact WHERE valor_global > 0
)
SELECT n AS total_contratos,
    sign(c) * ((2 * abs(c) * 100 + 100000000000) // 200000000000) / 100.0 AS valor_total_bilhoes,
    sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 AS ticket_medio,
    CASE WHEN n > 0 THEN f END AS fornecedores_distintos,
    CASE WHEN n > 0 THEN o END AS orgaos_distintos,
    d0 AS data_inicio, d1 AS data_fim
FROM agg
