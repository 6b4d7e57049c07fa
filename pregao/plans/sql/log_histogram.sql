-- base: _silver
, v AS (
    SELECT log10(greatest(valor_global, 1.0)) AS x FROM silver
    WHERE data_assinatura IS NOT NULL AND valor_global BETWEEN 1 AND 1e10 AND year(data_assinatura) BETWEEN 2021 AND 2026
), b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (
    SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM b0 WHERE lo0 IS NOT NULL
), bins AS (
    SELECT CAST(k AS INTEGER) AS bin, lo + (k - 1) * ((hi - lo) / 80) AS limite_inferior, lo + k * ((hi - lo) / 80) AS limite_superior
    FROM b, range(1, 81) t(k)
)
SELECT bin, limite_inferior, limite_superior,
    (SELECT count(*) FROM v WHERE x >= limite_inferior AND (x < limite_superior OR (bin = 80 AND x <= (SELECT hi FROM b)))) AS qtd
FROM bins ORDER BY bin
