-- base: _silver, _star
SELECT ano_mes_coleta, year(data_assinatura) AS ano, month(data_assinatura) AS mes, id_modalidade, categoria_processo,
    count(*) AS contratos, coalesce(sum(valor_global), 0) AS valor_total,
    count(*) FILTER (valor_global > 0) AS contratos_positivos, coalesce(sum(valor_global) FILTER (valor_global > 0), 0) AS valor_positivo
FROM fact GROUP BY ALL
