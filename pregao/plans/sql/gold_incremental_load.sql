-- base: _silver, _star
SELECT * FROM fact
WHERE ano_mes_coleta NOT IN (SELECT ano_mes_coleta FROM carregamentos WHERE camada = 'gold')
