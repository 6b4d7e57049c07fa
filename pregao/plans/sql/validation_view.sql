SELECT
    CASE WHEN numeroControlePNCP IS NULL OR numeroControlePNCP = '' THEN numeroControlePncpCompra ELSE numeroControlePNCP END AS numeroControlePNCP,
    orgaoEntidade.cnpj AS orgaoEntidade_cnpj,
    orgaoEntidade.razaoSocial AS orgaoEntidade_razaoSocial,
    unidadeOrgao.ufSigla AS unidadeOrgao_ufSigla,
    valorGlobal, valorInicial, dataAssinatura, tipoPessoa,
    orgaoEntidade.esferaId AS esferaId,
    anoContrato
FROM contratos_bronze
