-- base: _silver, _star
, top AS (
    SELECT f.*, b.nome_unidade FROM fact f JOIN dim_orgaos b ON b.orgao_entidade_id = f.orgao_entidade_id
    WHERE f.valor_global > 0 AND b.nome_orgao ILIKE '%universidade de são paulo%'
    ORDER BY f.valor_global DESC, f.id_contrato LIMIT 100
)
SELECT CAST(row_number() OVER (ORDER BY top.valor_global DESC, top.id_contrato) AS INTEGER) AS ranking,
    top.nome_unidade, top.id_contrato_pncp, top.numero_contrato, top.categoria_processo,
    coalesce(t.nome_modalidade, 'Não informado') AS modalidade, s.nome_contratada AS fornecedor,
    top.data_assinatura, top.data_vigencia_fim, top.valor_global
FROM top LEFT JOIN dim_modalidades t ON t.id_modalidade = top.id_modalidade
LEFT JOIN dim_fornecedores s ON s.cnpj_contratada = top.cnpj_contratada
ORDER BY ranking
