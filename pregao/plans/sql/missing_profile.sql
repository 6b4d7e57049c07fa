-- base: _silver
, c AS (
    SELECT count(*) AS linhas,
        count(*) FILTER (WHERE id IS NULL OR regexp_replace(id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS id,
        count(*) FILTER (WHERE orgao_entidade_id IS NULL OR regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS orgao_entidade_id,
        count(*) FILTER (WHERE orgao_entidade_nome IS NULL OR regexp_replace(orgao_entidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS orgao_entidade_nome,
        count(*) FILTER (WHERE objeto_contrato IS NULL OR regexp_replace(objeto_contrato, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS objeto_contrato,
        count(*) FILTER (WHERE numero_contrato IS NULL OR regexp_replace(numero_contrato, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS numero_contrato,
        count(*) FILTER (WHERE processo IS NULL OR regexp_replace(processo, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS processo,
        count(*) FILTER (WHERE categoria_processo_id IS NULL) AS categoria_processo_id,
        count(*) FILTER (WHERE categoria_processo_nome IS NULL OR regexp_replace(categoria_processo_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS categoria_processo_nome,
        count(*) FILTER (WHERE cnpj_contratada IS NULL OR regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS cnpj_contratada,
        count(*) FILTER (WHERE nome_contratada IS NULL OR regexp_replace(nome_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS nome_contratada,
        count(*) FILTER (WHERE valor_inicial IS NULL) AS valor_inicial,
        count(*) FILTER (WHERE valor_global IS NULL) AS valor_global,
        count(*) FILTER (WHERE valor_parcelas IS NULL) AS valor_parcelas,
        count(*) FILTER (WHERE data_assinatura IS NULL) AS data_assinatura,
        count(*) FILTER (WHERE data_vigencia_inicio IS NULL) AS data_vigencia_inicio,
        count(*) FILTER (WHERE data_vigencia_fim IS NULL) AS data_vigencia_fim,
        count(*) FILTER (WHERE situacao_contrato_id IS NULL) AS situacao_contrato_id,
        count(*) FILTER (WHERE situacao_contrato_nome IS NULL OR regexp_replace(situacao_contrato_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS situacao_contrato_nome,
        count(*) FILTER (WHERE data_publicacao IS NULL) AS data_publicacao,
        count(*) FILTER (WHERE ni_fornecedor IS NULL OR regexp_replace(ni_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS ni_fornecedor,
        count(*) FILTER (WHERE nome_razao_social_fornecedor IS NULL OR regexp_replace(nome_razao_social_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS nome_razao_social_fornecedor,
        count(*) FILTER (WHERE codigo_unidade IS NULL OR regexp_replace(codigo_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS codigo_unidade,
        count(*) FILTER (WHERE nome_unidade IS NULL OR regexp_replace(nome_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS nome_unidade,
        count(*) FILTER (WHERE modalidade_id IS NULL) AS modalidade_id,
        count(*) FILTER (WHERE modalidade_nome IS NULL OR regexp_replace(modalidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS modalidade_nome,
        count(*) FILTER (WHERE ano_mes_coleta IS NULL OR regexp_replace(ano_mes_coleta, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = '') AS ano_mes_coleta,
        count(*) FILTER (WHERE data_coleta IS NULL) AS data_coleta
    FROM silver
), u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (linhas)) INTO NAME coluna VALUE faltantes)
SELECT coluna, faltantes, ((2 * CAST(faltantes AS HUGEINT) * 1000000 + linhas) // (2 * linhas)) / 10000.0 AS pct,
    ((2 * CAST(faltantes AS HUGEINT) * 1000000 + linhas) // (2 * linhas)) / 10000.0 > 10 AS alerta
FROM u ORDER BY pct DESC, CASE coluna WHEN 'id' THEN 0 WHEN 'orgao_entidade_id' THEN 1 WHEN 'orgao_entidade_nome' THEN 2 WHEN 'objeto_contrato' THEN 3 WHEN 'numero_contrato' THEN 4 WHEN 'processo' THEN 5 WHEN 'categoria_processo_id' THEN 6 WHEN 'categoria_processo_nome' THEN 7 WHEN 'cnpj_contratada' THEN 8 WHEN 'nome_contratada' THEN 9 WHEN 'valor_inicial' THEN 10 WHEN 'valor_global' THEN 11 WHEN 'valor_parcelas' THEN 12 WHEN 'data_assinatura' THEN 13 WHEN 'data_vigencia_inicio' THEN 14 WHEN 'data_vigencia_fim' THEN 15 WHEN 'situacao_contrato_id' THEN 16 WHEN 'situacao_contrato_nome' THEN 17 WHEN 'data_publicacao' THEN 18 WHEN 'ni_fornecedor' THEN 19 WHEN 'nome_razao_social_fornecedor' THEN 20 WHEN 'codigo_unidade' THEN 21 WHEN 'nome_unidade' THEN 22 WHEN 'modalidade_id' THEN 23 WHEN 'modalidade_nome' THEN 24 WHEN 'ano_mes_coleta' THEN 25 WHEN 'data_coleta' THEN 26 END
