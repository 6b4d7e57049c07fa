-- base: _loaded_months, _silver, _star
SELECT f.*, o.nome_orgao, o.codigo_unidade, o.nome_unidade, s.nome_contratada, s.nome_razao_social, m.nome_modalidade, e.nome_situacao
FROM fact f
LEFT JOIN dim_orgaos o ON f.orgao_entidade_id = o.orgao_entidade_id
LEFT JOIN dim_fornecedores s ON f.cnpj_contratada = s.cnpj_contratada
LEFT JOIN dim_modalidades m ON f.id_modalidade = m.id_modalidade
LEFT JOIN dim_situacoes e ON f.id_situacao = e.id_situacao
