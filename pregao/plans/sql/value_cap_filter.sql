-- base: _silver
SELECT mes_coleta, id, valor_global FROM typed WHERE valor_global <= 1e10
