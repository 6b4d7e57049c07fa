-- base: _silver
SELECT * FROM silver
WHERE ano_mes_coleta NOT IN (SELECT ano_mes_coleta FROM carregamentos WHERE camada = 'silver')
