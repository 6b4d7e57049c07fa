-- Raw records of the months that the gold layer has loaded.
WITH contratos_bronze AS (
    SELECT * FROM contratos_bronze WHERE replace(mes_coleta, '_', '') IN (SELECT ano_mes_coleta FROM carregamentos WHERE camada = 'gold')
)
