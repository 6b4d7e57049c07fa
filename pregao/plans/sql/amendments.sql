-- base: _silver, _star
, g AS (
    SELECT CAST(year(f.data_assinatura) AS INTEGER) AS ano, coalesce(t.nome_modalidade, 'Não informado') AS modalidade,
        count(*) AS total,
        count(*) FILTER (WHERE f.valor_global > f.valor_inicial AND f.valor_inicial > 0) AS com_aditivo,
        avg(CASE WHEN f.valor_inicial > 0 THEN CAST(f.valor_global - f.valor_inicial AS DOUBLE) / CAST(f.valor_inicial AS DOUBLE) * 100 END) AS m
    FROM fact f LEFT JOIN dim_modalidades t ON t.id_modalidade = f.id_modalidade
    WHERE f.valor_global > 0 AND f.data_assinatura IS NOT NULL GROUP BY ALL
)
SELECT ano, modalidade, total, com_aditivo, round(m, 2) AS variacao_media_pct FROM g
ORDER BY ano, com_aditivo DESC, modalidade
