-- base: _silver, _star
SELECT * FROM fact
WHERE ano_mes_coleta IN (
    SELECT DISTINCT replace(mes_coleta, '_', '') AS m FROM contratos_bronze ORDER BY m DESC LIMIT 7
)
