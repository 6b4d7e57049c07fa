-- base: _silver
SELECT mes_coleta, pagina, posicao, id,
        CAST(CASE WHEN regexp_full_match(data_assinatura, '\d{8}') THEN try_strptime(data_assinatura, '%Y%m%d') WHEN regexp_full_match(data_assinatura, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_assinatura, '%Y-%m-%d') WHEN regexp_full_match(data_assinatura, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(data_assinatura, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(data_assinatura, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+') THEN try_strptime(left(data_assinatura, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS TIMESTAMP) AS data_assinatura,
        CAST(CASE WHEN regexp_full_match(data_vigencia_inicio, '\d{8}') THEN try_strptime(data_vigencia_inicio, '%Y%m%d') WHEN regexp_full_match(data_vigencia_inicio, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_vigencia_inicio, '%Y-%m-%d') WHEN regexp_full_match(data_vigencia_inicio, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(data_vigencia_inicio, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(data_vigencia_inicio, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+') THEN try_strptime(left(data_vigencia_inicio, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS TIMESTAMP) AS data_vigencia_inicio,
        CAST(CASE WHEN regexp_full_match(data_vigencia_fim, '\d{8}') THEN try_strptime(data_vigencia_fim, '%Y%m%d') WHEN regexp_full_match(data_vigencia_fim, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_vigencia_fim, '%Y-%m-%d') WHEN regexp_full_match(data_vigencia_fim, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(data_vigencia_fim, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(data_vigencia_fim, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+') THEN try_strptime(left(data_vigencia_fim, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS TIMESTAMP) AS data_vigencia_fim,
        CAST(CASE WHEN regexp_full_match(data_publicacao, '\d{8}') THEN try_strptime(data_publicacao, '%Y%m%d') WHEN regexp_full_match(data_publicacao, '\d{4}-\d{2}-\d{2}') THEN try_strptime(data_publicacao, '%Y-%m-%d') WHEN regexp_full_match(data_publicacao, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(data_publicacao, '%Y-%m-%dT%H:%M:%S') WHEN regexp_full_match(data_publicacao, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+') THEN try_strptime(left(data_publicacao, 26), '%Y-%m-%dT%H:%M:%S.%f') END AS TIMESTAMP) AS data_publicacao
FROM cleaned
