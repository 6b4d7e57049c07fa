-- base: _silver, _star
, days AS (
    SELECT CAST(d AS DATE) AS id_data FROM range(DATE '2021-01-01', DATE '2030-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    UNION
    SELECT x FROM (SELECT unnest([data_assinatura, data_vigencia_inicio, data_vigencia_fim, data_publicacao]) AS x FROM fact) WHERE x IS NOT NULL
)
SELECT id_data, CAST(day(id_data) AS SMALLINT) AS dia, CAST(month(id_data) AS SMALLINT) AS mes,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(id_data)] AS nome_mes,
    CAST(quarter(id_data) AS SMALLINT) AS trimestre, CAST(CASE WHEN month(id_data) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS semestre,
    CAST(year(id_data) AS SMALLINT) AS ano, isodow(id_data) >= 6 AS is_fim_semana
FROM days
