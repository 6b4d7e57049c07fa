-- base: _silver
, c AS (
    SELECT replace(mes_coleta, '_', '') AS ano_mes_coleta, count(*) AS linhas,
        count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE orgao_entidade_id IS NULL) AS orgao_entidade_id,
        count(*) FILTER (WHERE orgao_entidade_nome IS NULL) AS orgao_entidade_nome, count(*) FILTER (WHERE objeto_contrato IS NULL) AS objeto_contrato,
        count(*) FILTER (WHERE numero_contrato IS NULL) AS numero_contrato, count(*) FILTER (WHERE processo IS NULL) AS processo,
        count(*) FILTER (WHERE categoria_processo_id IS NULL) AS categoria_processo_id, count(*) FILTER (WHERE categoria_processo_nome IS NULL) AS categoria_processo_nome,
        count(*) FILTER (WHERE cnpj_contratada IS NULL) AS cnpj_contratada, count(*) FILTER (WHERE nome_contratada IS NULL) AS nome_contratada,
        count(*) FILTER (WHERE valor_inicial IS NULL) AS valor_inicial, count(*) FILTER (WHERE valor_global IS NULL) AS valor_global,
        count(*) FILTER (WHERE valor_parcelas IS NULL) AS valor_parcelas, count(*) FILTER (WHERE data_assinatura IS NULL) AS data_assinatura,
        count(*) FILTER (WHERE data_vigencia_inicio IS NULL) AS data_vigencia_inicio, count(*) FILTER (WHERE data_vigencia_fim IS NULL) AS data_vigencia_fim,
        count(*) FILTER (WHERE situacao_contrato_id IS NULL) AS situacao_contrato_id, count(*) FILTER (WHERE situacao_contrato_nome IS NULL) AS situacao_contrato_nome,
        count(*) FILTER (WHERE data_publicacao IS NULL) AS data_publicacao, count(*) FILTER (WHERE ni_fornecedor IS NULL) AS ni_fornecedor,
        count(*) FILTER (WHERE nome_razao_social_fornecedor IS NULL) AS nome_razao_social_fornecedor, count(*) FILTER (WHERE codigo_unidade IS NULL) AS codigo_unidade,
        count(*) FILTER (WHERE nome_unidade IS NULL) AS nome_unidade, count(*) FILTER (WHERE modalidade_id IS NULL) AS modalidade_id,
        count(*) FILTER (WHERE modalidade_nome IS NULL) AS modalidade_nome
    FROM flat GROUP BY 1
), u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (ano_mes_coleta, linhas)) INTO NAME coluna VALUE nulos)
SELECT ano_mes_coleta, coluna, ((2 * CAST(nulos AS HUGEINT) * 10000 + linhas) // (2 * linhas)) / 100.0 AS pct_nulos
FROM u WHERE nulos > 0
