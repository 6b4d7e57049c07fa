-- base: _silver
, c AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE coalesce(valor_inicial, 0) = 0) AS valor_inicial,
        count(*) FILTER (WHERE coalesce(valor_parcelas, 0) = 0) AS valor_parcelas,
        count(*) FILTER (WHERE coalesce(situacao_contrato_id, 0) = 0) AS situacao_contrato_id,
        count(*) FILTER (WHERE coalesce(modalidade_id, 0) = 0) AS modalidade_id
    FROM silver
), u AS (UNPIVOT c ON valor_inicial, valor_parcelas, situacao_contrato_id, modalidade_id INTO NAME coluna VALUE zeros)
SELECT coluna, zeros, zeros * 100.0 / n AS pct, zeros * 100.0 / n > 50 AS alerta FROM u
