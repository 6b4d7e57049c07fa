-- base: _silver, _star
SELECT count(*) AS total_contratos, CAST(sum(valor_global) AS DECIMAL(38,2)) AS valor_global_sum,
    avg(CAST(valor_global AS DOUBLE)) AS valor_global_avg,
    quantile_cont(CAST(valor_global AS DOUBLE), 0.5) AS valor_global_median,
    count(DISTINCT cnpj_contratada) AS fornecedores_distintos, count(DISTINCT orgao_entidade_id) AS orgaos_distintos
FROM fact
