current_silver AS (
    SELECT * FROM silver_l WHERE id = ''
    UNION ALL
    SELECT * FROM silver_l WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ano_mes_coleta DESC, pagina, posicao) = 1
)
