WITH s AS (
    SELECT mes_coleta, gravado_em,
        CASE WHEN json_valid(conteudo) AND json_type(conteudo) = 'ARRAY' THEN json_array_length(conteudo) END AS n,
        trim(conteudo) = '' AS blank
    FROM paginas_bronze
)
SELECT mes_coleta, CAST(left(mes_coleta, 4) AS INTEGER) AS ano, CAST(substr(mes_coleta, 6, 2) AS INTEGER) AS mes,
    CASE WHEN count(*) FILTER (WHERE n IS NULL AND NOT blank) = 0 THEN 'ok' ELSE 'falha' END AS status,
    count(*) AS paginas, CAST(coalesce(sum(n), 0) AS BIGINT) AS registros,
    count(*) FILTER (WHERE n = 0 OR (n IS NULL AND blank)) AS paginas_vazias,
    count(*) FILTER (WHERE n IS NULL AND NOT blank) AS paginas_ilegiveis,
    max(gravado_em) AS coletado_em
FROM s GROUP BY mes_coleta ORDER BY mes_coleta
