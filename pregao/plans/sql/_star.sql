-- The gold star over all months: facts with month ranks, and the four upserted dimensions.
WITH fact AS (
    SELECT
        CAST(ano_mes_coleta AS BIGINT) * 1000000000
            + row_number() OVER (PARTITION BY ano_mes_coleta ORDER BY id, pagina, posicao) AS id_contrato,
        CASE WHEN id IS NULL OR regexp_replace(id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 100) END AS id_contrato_pncp,
        CASE WHEN numero_contrato IS NULL OR regexp_replace(numero_contrato, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(numero_contrato, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 100) END AS numero_contrato,
        CASE WHEN processo IS NULL OR regexp_replace(processo, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(processo, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 100) END AS processo,
        CAST(nullif(categoria_processo_id, 0) AS INTEGER) AS categoria_processo_id,
        CASE WHEN categoria_processo_nome IS NULL OR regexp_replace(categoria_processo_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(categoria_processo_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 100) END AS categoria_processo,
        CASE WHEN orgao_entidade_id IS NULL OR regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 50) END AS orgao_entidade_id,
        CASE WHEN cnpj_contratada IS NULL OR regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 14) END AS cnpj_contratada,
        CAST(nullif(modalidade_id, 0) AS INTEGER) AS id_modalidade,
        CAST(nullif(situacao_contrato_id, 0) AS INTEGER) AS id_situacao,
        CASE WHEN year(data_assinatura) BETWEEN 2000 AND 2100 THEN CAST(data_assinatura AS DATE) END AS data_assinatura,
        CASE WHEN year(data_vigencia_inicio) BETWEEN 2000 AND 2100 THEN CAST(data_vigencia_inicio AS DATE) END AS data_vigencia_inicio,
        CASE WHEN year(data_vigencia_fim) BETWEEN 2000 AND 2100 THEN CAST(data_vigencia_fim AS DATE) END AS data_vigencia_fim,
        CASE WHEN year(data_publicacao) BETWEEN 2000 AND 2100 THEN CAST(data_publicacao AS DATE) END AS data_publicacao,
        CAST(round(valor_inicial, 2) AS DECIMAL(18,2)) AS valor_inicial,
        CAST(round(valor_global, 2) AS DECIMAL(18,2)) AS valor_global,
        CAST(round(valor_parcelas, 2) AS DECIMAL(18,2)) AS valor_parcelas,
        CASE WHEN ano_mes_coleta IS NULL OR regexp_replace(ano_mes_coleta, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(ano_mes_coleta, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 6) END AS ano_mes_coleta,
        TIMESTAMP '2026-03-21 00:00:00' AS data_carga,
        'pregao_loader' AS usuario_ingestao
    FROM silver_l
),
type_picks AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT CAST(nullif(modalidade_id, 0) AS INTEGER) AS k, ano_mes_coleta AS mes,
            CASE WHEN modalidade_nome IS NULL OR regexp_replace(modalidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(modalidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 100) END AS nome,
            row_number() OVER (PARTITION BY CAST(nullif(modalidade_id, 0) AS INTEGER), ano_mes_coleta ORDER BY pagina, posicao) AS rn
        FROM silver_l WHERE TRUE
    ) WHERE rn = 1 AND k IS NOT NULL
),
status_picks AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT CAST(nullif(situacao_contrato_id, 0) AS INTEGER) AS k, ano_mes_coleta AS mes,
            CASE WHEN situacao_contrato_nome IS NULL OR regexp_replace(situacao_contrato_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(situacao_contrato_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 100) END AS nome,
            row_number() OVER (PARTITION BY CAST(nullif(situacao_contrato_id, 0) AS INTEGER), ano_mes_coleta ORDER BY pagina, posicao) AS rn
        FROM silver_l WHERE TRUE
    ) WHERE rn = 1 AND k IS NOT NULL
),
buyer_picks AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT CASE WHEN orgao_entidade_id IS NULL OR regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 50) END AS k, ano_mes_coleta AS mes,
            CASE WHEN orgao_entidade_nome IS NULL OR regexp_replace(orgao_entidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(orgao_entidade_nome, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 255) END AS nome_orgao,
            CASE WHEN codigo_unidade IS NULL OR regexp_replace(codigo_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(codigo_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 50) END AS codigo_unidade,
            CASE WHEN nome_unidade IS NULL OR regexp_replace(nome_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(nome_unidade, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 255) END AS nome_unidade,
            row_number() OVER (PARTITION BY CASE WHEN orgao_entidade_id IS NULL OR regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(orgao_entidade_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 50) END, ano_mes_coleta ORDER BY pagina, posicao) AS rn
        FROM silver_l WHERE TRUE
    ) WHERE rn = 1 AND k IS NOT NULL
),
supplier_picks AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT CASE WHEN cnpj_contratada IS NULL OR regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 14) END AS k, ano_mes_coleta AS mes,
            CASE WHEN nome_contratada IS NULL OR regexp_replace(nome_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(nome_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 255) END AS nome_contratada,
            CASE WHEN nome_razao_social_fornecedor IS NULL OR regexp_replace(nome_razao_social_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(nome_razao_social_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 255) END AS nome_razao_social,
            CASE WHEN ni_fornecedor IS NULL OR regexp_replace(ni_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(ni_fornecedor, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 20) END AS ni_fornecedor,
            row_number() OVER (PARTITION BY CASE WHEN cnpj_contratada IS NULL OR regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') IN ('', 'None', 'nan', 'NaN') THEN NULL ELSE substr(regexp_replace(cnpj_contratada, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), 1, 14) END, ano_mes_coleta ORDER BY pagina, posicao) AS rn
        FROM silver_l WHERE TRUE
    ) WHERE rn = 1 AND k IS NOT NULL
),
type_latest AS (
    SELECT k, arg_max(nome, mes) AS nome FROM type_picks WHERE nome IS NOT NULL GROUP BY k
),
dim_modalidades AS (
    SELECT CAST(id_modalidade AS INTEGER) AS id_modalidade, nome_modalidade FROM modalidades_gold
    WHERE CAST(id_modalidade AS INTEGER) NOT IN (SELECT k FROM type_latest)
    UNION ALL
    SELECT k, nome FROM type_latest
),
dim_situacoes AS (
    SELECT k AS id_situacao, arg_max(nome, mes) AS nome_situacao FROM status_picks WHERE nome IS NOT NULL GROUP BY k
),
buyer_latest AS (
    SELECT k, arg_max(struct_pack(nome_orgao, codigo_unidade, nome_unidade), mes) AS v FROM buyer_picks GROUP BY k
),
dim_orgaos AS (
    SELECT orgao_entidade_id, nome_orgao, codigo_unidade, nome_unidade FROM orgaos_gold
    WHERE orgao_entidade_id NOT IN (SELECT k FROM buyer_latest)
    UNION ALL
    SELECT k, v.nome_orgao, v.codigo_unidade, v.nome_unidade FROM buyer_latest
),
supplier_seen AS (
    SELECT k,
        arg_max(struct_pack(nome_contratada, nome_razao_social), mes) AS v,
        arg_min_null(ni_fornecedor, mes) AS ni_primeiro
    FROM supplier_picks GROUP BY k
),
dim_fornecedores AS (
    SELECT cnpj_contratada, nome_contratada, nome_razao_social, ni_fornecedor FROM fornecedores_gold
    WHERE cnpj_contratada NOT IN (SELECT k FROM supplier_seen)
    UNION ALL
    SELECT s.k, s.v.nome_contratada, s.v.nome_razao_social,
        CASE WHEN g.cnpj_contratada IS NOT NULL THEN g.ni_fornecedor ELSE s.ni_primeiro END
    FROM supplier_seen s LEFT JOIN fornecedores_gold g ON g.cnpj_contratada = s.k
)
