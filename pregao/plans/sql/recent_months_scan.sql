SELECT * FROM contratos_bronze
WHERE mes_coleta IN (SELECT DISTINCT mes_coleta FROM contratos_bronze ORDER BY mes_coleta DESC LIMIT 3)
