-- base: _silver, _star
, days AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '2021-01-01', DATE '2030-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), fact_days AS (
    SELECT x AS d, min(ano_mes_coleta) AS desde
    FROM (SELECT ano_mes_coleta, unnest([data_assinatura, data_vigencia_inicio, data_vigencia_fim, data_publicacao]) AS x FROM fact)
    WHERE x IS NOT NULL GROUP BY x
), contrib AS (
    SELECT 'orgao_entidade_id' AS chave, k AS valor, min(mes) AS desde FROM buyer_picks GROUP BY k
    UNION ALL SELECT 'cnpj_contratada', k, min(mes) FROM supplier_picks GROUP BY k
    UNION ALL SELECT 'id_modalidade', CAST(k AS VARCHAR), min(mes) FROM type_picks WHERE nome IS NOT NULL GROUP BY k
    UNION ALL SELECT 'id_situacao', CAST(k AS VARCHAR), min(mes) FROM status_picks WHERE nome IS NOT NULL GROUP BY k
    UNION ALL SELECT 'id_modalidade', CAST(CAST(id_modalidade AS INTEGER) AS VARCHAR), '000000' FROM modalidades_gold
    UNION ALL SELECT 'orgao_entidade_id', orgao_entidade_id, '000000' FROM orgaos_gold
    UNION ALL SELECT 'cnpj_contratada', cnpj_contratada, '000000' FROM fornecedores_gold
    UNION ALL SELECT c.chave, CAST(days.d AS VARCHAR), '000000' FROM days, (VALUES ('data_assinatura'), ('data_vigencia_inicio'), ('data_vigencia_fim'), ('data_publicacao')) c(chave)
    UNION ALL SELECT c.chave, CAST(fact_days.d AS VARCHAR), fact_days.desde FROM fact_days, (VALUES ('data_assinatura'), ('data_vigencia_inicio'), ('data_vigencia_fim'), ('data_publicacao')) c(chave)
), keys AS (
    SELECT chave, valor, min(desde) AS desde FROM contrib GROUP BY ALL
), usage AS (
    SELECT ano_mes_coleta, 'orgao_entidade_id' AS chave, orgao_entidade_id AS valor FROM fact
    UNION ALL SELECT ano_mes_coleta, 'cnpj_contratada', cnpj_contratada FROM fact
    UNION ALL SELECT ano_mes_coleta, 'id_modalidade', CAST(id_modalidade AS VARCHAR) FROM fact
    UNION ALL SELECT ano_mes_coleta, 'id_situacao', CAST(id_situacao AS VARCHAR) FROM fact
    UNION ALL SELECT ano_mes_coleta, 'data_assinatura', CAST(data_assinatura AS VARCHAR) FROM fact
    UNION ALL SELECT ano_mes_coleta, 'data_vigencia_inicio', CAST(data_vigencia_inicio AS VARCHAR) FROM fact
    UNION ALL SELECT ano_mes_coleta, 'data_vigencia_fim', CAST(data_vigencia_fim AS VARCHAR) FROM fact
    UNION ALL SELECT ano_mes_coleta, 'data_publicacao', CAST(data_publicacao AS VARCHAR) FROM fact
)
SELECT u.ano_mes_coleta, u.chave, CAST(count(*) AS BIGINT) AS violacoes
FROM usage u LEFT JOIN keys k ON k.chave = u.chave AND k.valor = u.valor
WHERE u.valor IS NOT NULL AND (k.desde IS NULL OR k.desde > u.ano_mes_coleta)
GROUP BY ALL
