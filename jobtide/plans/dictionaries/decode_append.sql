SELECT competenciamov, saldomovimentacao, municipio, uf, regiao, cbo2002ocupacao, secao, subclasse,
    sheet_label(municipio) AS municipio_descricao,
    sheet_label(uf) AS uf_descricao,
    sheet_label(regiao) AS regiao_descricao,
    sheet_label(cbo2002ocupacao) AS cbo2002ocupacao_descricao,
    sheet_label(secao) AS secao_descricao,
    sheet_label(subclasse) AS subclasse_descricao
FROM movements
