-- Shared steps of the silver clean: flatten, first copy per month, strip, type, cap, dates.
WITH flat AS (
    SELECT
        mes_coleta, pagina, posicao,
        CASE WHEN numeroControlePNCP IS NULL OR numeroControlePNCP = '' THEN numeroControlePncpCompra ELSE numeroControlePNCP END AS id,
        orgaoEntidade.cnpj AS orgao_entidade_id,
        orgaoEntidade.razaoSocial AS orgao_entidade_nome,
        objetoContrato AS objeto_contrato,
        numeroContratoEmpenho AS numero_contrato,
        processo,
        categoriaProcesso.id AS categoria_processo_id,
        categoriaProcesso.nome AS categoria_processo_nome,
        CASE WHEN tipoPessoa = 'PJ' THEN niFornecedor END AS cnpj_contratada,
        nomeRazaoSocialFornecedor AS nome_contratada,
        valorInicial AS valor_inicial,
        valorGlobal AS valor_global,
        coalesce(valorParcela, valorParcelas) AS valor_parcelas,
        dataAssinatura AS data_assinatura,
        dataVigenciaInicio AS data_vigencia_inicio,
        dataVigenciaFim AS data_vigencia_fim,
        situacaoContratoId AS situacao_contrato_id,
        situacaoContratoNome AS situacao_contrato_nome,
        dataPublicacaoPncp AS data_publicacao,
        niFornecedor AS ni_fornecedor,
        nomeRazaoSocialFornecedor AS nome_razao_social_fornecedor,
        unidadeOrgao.codigoUnidade AS codigo_unidade,
        unidadeOrgao.nomeUnidade AS nome_unidade,
        tipoContrato.id AS modalidade_id,
        tipoContrato.nome AS modalidade_nome
    FROM contratos_bronze
),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY mes_coleta, id ORDER BY pagina, posicao) AS rn FROM flat
    ) WHERE rn = 1
),
cleaned AS (
    SELECT mes_coleta, pagina, posicao,
        CASE WHEN id IS NULL OR regexp_replace(id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS id,
        CASE WHEN orgao_entidade_id IS NULL OR regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS orgao_entidade_id,
        CASE WHEN orgao_entidade_nome IS NULL OR regexp_replace(orgao_entidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(orgao_entidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS orgao_entidade_nome,
        CASE WHEN objeto_contrato IS NULL OR regexp_replace(objeto_contrato, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(objeto_contrato, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS objeto_contrato,
        CASE WHEN numero_contrato IS NULL OR regexp_replace(numero_contrato, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(numero_contrato, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS numero_contrato,
        CASE WHEN processo IS NULL OR regexp_replace(processo, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(processo, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS processo,
        CASE WHEN categoria_processo_id IS NULL OR regexp_replace(categoria_processo_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(categoria_processo_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS categoria_processo_id,
        CASE WHEN categoria_processo_nome IS NULL OR regexp_replace(categoria_processo_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(categoria_processo_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS categoria_processo_nome,
        CASE WHEN cnpj_contratada IS NULL OR regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS cnpj_contratada,
        CASE WHEN nome_contratada IS NULL OR regexp_replace(nome_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(nome_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS nome_contratada,
        CASE WHEN valor_inicial IS NULL OR regexp_replace(valor_inicial, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(valor_inicial, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS valor_inicial,
        CASE WHEN valor_global IS NULL OR regexp_replace(valor_global, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(valor_global, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS valor_global,
        CASE WHEN valor_parcelas IS NULL OR regexp_replace(valor_parcelas, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(valor_parcelas, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS valor_parcelas,
        CASE WHEN data_assinatura IS NULL OR regexp_replace(data_assinatura, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(data_assinatura, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS data_assinatura,
        CASE WHEN data_vigencia_inicio IS NULL OR regexp_replace(data_vigencia_inicio, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(data_vigencia_inicio, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS data_vigencia_inicio,
        CASE WHEN data_vigencia_fim IS NULL OR regexp_replace(data_vigencia_fim, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(data_vigencia_fim, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS data_vigencia_fim,
        CASE WHEN situacao_contrato_id IS NULL OR regexp_replace(situacao_contrato_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(situacao_contrato_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS situacao_contrato_id,
        CASE WHEN situacao_contrato_nome IS NULL OR regexp_replace(situacao_contrato_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(situacao_contrato_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS situacao_contrato_nome,
        CASE WHEN data_publicacao IS NULL OR regexp_replace(data_publicacao, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(data_publicacao, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS data_publicacao,
        CASE WHEN ni_fornecedor IS NULL OR regexp_replace(ni_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(ni_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS ni_fornecedor,
        CASE WHEN nome_razao_social_fornecedor IS NULL OR regexp_replace(nome_razao_social_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(nome_razao_social_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS nome_razao_social_fornecedor,
        CASE WHEN codigo_unidade IS NULL OR regexp_replace(codigo_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(codigo_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS codigo_unidade,
        CASE WHEN nome_unidade IS NULL OR regexp_replace(nome_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(nome_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS nome_unidade,
        CASE WHEN modalidade_id IS NULL OR regexp_replace(modalidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(modalidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS modalidade_id,
        CASE WHEN modalidade_nome IS NULL OR regexp_replace(modalidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('None', 'nan', 'NaN') THEN '' ELSE regexp_replace(modalidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS modalidade_nome
    FROM firsts
),
typed AS (
    SELECT mes_coleta, pagina, posicao,
        id,
        orgao_entidade_id,
        orgao_entidade_nome,
        objeto_contrato,
        numero_contrato,
        processo,
        coalesce(CASE WHEN abs(CASE WHEN regexp_full_match(categoria_processo_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(categoria_processo_id AS DOUBLE)) THEN TRY_CAST(categoria_processo_id AS DOUBLE) END) < 9.2e18 THEN CAST(trunc(CASE WHEN regexp_full_match(categoria_processo_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(categoria_processo_id AS DOUBLE)) THEN TRY_CAST(categoria_processo_id AS DOUBLE) END) AS BIGINT) END, 0) AS categoria_processo_id,
        categoria_processo_nome,
        cnpj_contratada,
        nome_contratada,
        coalesce(CASE WHEN regexp_full_match(valor_inicial, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(valor_inicial AS DOUBLE)) THEN TRY_CAST(valor_inicial AS DOUBLE) END, 0.0) AS valor_inicial,
        coalesce(CASE WHEN regexp_full_match(valor_global, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(valor_global AS DOUBLE)) THEN TRY_CAST(valor_global AS DOUBLE) END, 0.0) AS valor_global,
        coalesce(CASE WHEN regexp_full_match(valor_parcelas, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(valor_parcelas AS DOUBLE)) THEN TRY_CAST(valor_parcelas AS DOUBLE) END, 0.0) AS valor_parcelas,
        data_assinatura,
        data_vigencia_inicio,
        data_vigencia_fim,
        coalesce(CASE WHEN abs(CASE WHEN regexp_full_match(situacao_contrato_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(situacao_contrato_id AS DOUBLE)) THEN TRY_CAST(situacao_contrato_id AS DOUBLE) END) < 9.2e18 THEN CAST(trunc(CASE WHEN regexp_full_match(situacao_contrato_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(situacao_contrato_id AS DOUBLE)) THEN TRY_CAST(situacao_contrato_id AS DOUBLE) END) AS BIGINT) END, 0) AS situacao_contrato_id,
        situacao_contrato_nome,
        data_publicacao,
        ni_fornecedor,
        nome_razao_social_fornecedor,
        codigo_unidade,
        nome_unidade,
        coalesce(CASE WHEN abs(CASE WHEN regexp_full_match(modalidade_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(modalidade_id AS DOUBLE)) THEN TRY_CAST(modalidade_id AS DOUBLE) END) < 9.2e18 THEN CAST(trunc(CASE WHEN regexp_full_match(modalidade_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(modalidade_id AS DOUBLE)) THEN TRY_CAST(modalidade_id AS DOUBLE) END) AS BIGINT) END, 0) AS modalidade_id,
        modalidade_nome
    FROM cleaned
),
silver_l AS (
    SELECT
        id,
        orgao_entidade_id,
        orgao_entidade_nome,
        objeto_contrato,
        numero_contrato,
        processo,
        categoria_processo_id,
        categoria_processo_nome,
        cnpj_contratada,
        nome_contratada,
        valor_inicial,
        valor_global,
        valor_parcelas,
        CAST(CASE WHEN regexp_full_match(data_assinatura, '\d{8}') THEN try_strptime(data_assinatura, '%Y%m%d') WHEN regexp_full_match(data_assinatura, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_assinatura, '%Y-%m-%d') WHEN regexp_full_match(data_assinatura, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(data_assinatura, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(data_assinatura, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+') THEN try_strptime(left(data_assinatura, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS TIMESTAMP) AS data_assinatura,
        CAST(CASE WHEN regexp_full_match(data_vigencia_inicio, '\d{8}') THEN try_strptime(data_vigencia_inicio, '%Y%m%d') WHEN regexp_full_match(data_vigencia_inicio, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_vigencia_inicio, '%Y-%m-%d') WHEN regexp_full_match(data_vigencia_inicio, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(data_vigencia_inicio, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(data_vigencia_inicio, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+') THEN try_strptime(left(data_vigencia_inicio, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS TIMESTAMP) AS data_vigencia_inicio,
        CAST(CASE WHEN regexp_full_match(data_vigencia_fim, '\d{8}') THEN try_strptime(data_vigencia_fim, '%Y%m%d') WHEN regexp_full_match(data_vigencia_fim, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_vigencia_fim, '%Y-%m-%d') WHEN regexp_full_match(data_vigencia_fim, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(data_vigencia_fim, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(data_vigencia_fim, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+') THEN try_strptime(left(data_vigencia_fim, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS TIMESTAMP) AS data_vigencia_fim,
        situacao_contrato_id,
        situacao_contrato_nome,
        CAST(CASE WHEN regexp_full_match(data_publicacao, '\d{8}') THEN try_strptime(data_publicacao, '%Y%m%d') WHEN regexp_full_match(data_publicacao, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_publicacao, '%Y-%m-%d') WHEN regexp_full_match(data_publicacao, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(data_publicacao, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(data_publicacao, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+') THEN try_strptime(left(data_publicacao, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS TIMESTAMP) AS data_publicacao,
        ni_fornecedor,
        nome_razao_social_fornecedor,
        codigo_unidade,
        nome_unidade,
        modalidade_id,
        modalidade_nome,
        replace(mes_coleta, '_', '') AS ano_mes_coleta,
        TIMESTAMP '2026-03-21 00:00:00' AS data_coleta,
        pagina, posicao
    FROM typed
    WHERE valor_global <= 1e10
),
silver AS (
    SELECT * EXCLUDE (pagina, posicao) FROM silver_l
)
