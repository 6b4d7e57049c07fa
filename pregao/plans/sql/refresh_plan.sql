WITH spine AS (
    SELECT strftime(d, '%Y_%m') AS mes_coleta, year(d) AS ano, month(d) AS mes
    FROM range(DATE '2021-01-01', DATE '2026-03-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)
), man AS (
    SELECT left(arquivo, 7) AS mes_coleta, max(total_paginas) FILTER (WHERE status = 'ok') AS manifest_paginas,
        bool_or(status = 'ok') AS ok
    FROM manifestos GROUP BY 1
), src AS (
    SELECT mes_coleta, arg_max(totalPaginas, consultado_em) AS fonte_paginas FROM consultas_api
    WHERE http_status = 200 AND totalPaginas IS NOT NULL GROUP BY 1
), j AS (
    SELECT s.mes_coleta, CAST((2026 * 12 + 3) - (s.ano * 12 + s.mes) AS INTEGER) AS idade_meses,
        CAST(m.manifest_paginas AS INTEGER) AS manifest_paginas, CAST(f.fonte_paginas AS INTEGER) AS fonte_paginas,
        coalesce(m.ok, false) AS ok
    FROM spine s LEFT JOIN man m USING (mes_coleta) LEFT JOIN src f USING (mes_coleta)
)
SELECT mes_coleta, idade_meses, manifest_paginas, fonte_paginas,
    NOT ok OR coalesce(idade_meses <= 6 AND fonte_paginas > manifest_paginas, false) AS buscar,
    CASE WHEN NOT ok THEN 'sem_manifesto' WHEN coalesce(idade_meses <= 6 AND fonte_paginas > manifest_paginas, false) THEN 'mais_paginas' END AS motivo
FROM j ORDER BY mes_coleta
