SELECT DISTINCT replace(mes_coleta, '_', '') AS ano_mes_coleta FROM contratos_bronze
WHERE replace(mes_coleta, '_', '') NOT IN (SELECT ano_mes_coleta FROM carregamentos WHERE camada = 'silver')
