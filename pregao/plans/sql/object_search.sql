-- base: _silver, _current
, documents_read AS (
    SELECT *, regexp_extract_all(strip_accents(lower(objeto_contrato)), '[\p{L}\p{Nd}]+') AS words FROM current_silver WHERE id <> ''
),
overall AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM documents_read),
occurrences AS (
    SELECT id, word, count(*) AS f FROM (SELECT id, unnest(words) AS word FROM documents_read)
    WHERE word IN ('oxigenio', 'medicinal', 'com', 'instalacao') GROUP BY ALL
),
rarity AS (SELECT word, count(*) AS c FROM occurrences GROUP BY word),
scored AS (
    SELECT id, round(sum(ln(1 + (n - c + 0.5) / (c + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)), 6) AS pontos
    FROM occurrences JOIN rarity USING (word) JOIN documents_read USING (id), overall GROUP BY id
)
SELECT row_number() OVER (ORDER BY pontos DESC, id) AS ranking, pontos, id, ano_mes_coleta, objeto_contrato,
    orgao_entidade_nome, nome_contratada, data_assinatura, valor_global
FROM scored JOIN documents_read USING (id) ORDER BY ranking LIMIT 50
