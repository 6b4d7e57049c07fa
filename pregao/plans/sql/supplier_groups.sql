-- base: _silver, _current
, companies AS (
    SELECT *, regexp_replace(upper(ni_fornecedor), '[^A-Z0-9]', '', 'g') AS company FROM current_silver
)
SELECT left(company, 8) AS raiz,
    arg_min(nome_contratada, (-CAST(ano_mes_coleta AS INTEGER), pagina, posicao)) FILTER (nome_contratada <> '') AS nome,
    coalesce(list_sort(list(DISTINCT nome_contratada) FILTER (nome_contratada <> '')), []) AS nomes,
    count(DISTINCT company) AS estabelecimentos,
    count(*) FILTER (valor_global > 0) AS contratos,
    CAST(coalesce(sum(CAST(round(valor_global, 2) AS DECIMAL(18,2))) FILTER (valor_global > 0), 0) AS DECIMAL(38,2)) AS valor_total
FROM companies WHERE length(company) = 14 GROUP BY 1
