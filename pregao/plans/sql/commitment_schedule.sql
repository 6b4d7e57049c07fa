-- base: _silver, _current
, contracts AS (
    SELECT row_number() OVER () AS k, left(nullif(orgao_entidade_id, ''), 50) AS orgao_entidade_id, round(valor_global, 2) AS v,
        CASE WHEN year(data_vigencia_inicio) BETWEEN 2000 AND 2100 THEN CAST(data_vigencia_inicio AS DATE) END AS a,
        CASE WHEN year(data_vigencia_fim) BETWEEN 2000 AND 2100 THEN CAST(data_vigencia_fim AS DATE) END AS b
    FROM current_silver WHERE round(valor_global, 2) > 0
),
days AS (
    SELECT k, unnest(range(CAST(a AS TIMESTAMP), CAST(b + 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM contracts WHERE a <= b
),
months AS (SELECT k, strftime(d, '%Y%m') AS mes, count(*) AS n FROM days GROUP BY ALL)
SELECT orgao_entidade_id, mes, count(*) AS contratos, sum(v * n / (b - a + 1)) AS valor FROM months JOIN contracts USING (k) GROUP BY ALL
UNION ALL
SELECT orgao_entidade_id, NULL, count(*), sum(v) FROM contracts WHERE (a <= b) IS NOT TRUE GROUP BY ALL
