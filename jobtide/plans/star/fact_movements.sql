SELECT
    localizacao_id,
    ocupacao_id,
    document_label(categoria) AS categoria,
    document_label(graudeinstrucao) AS graudeinstrucao,
    idade,
    TRY_CAST(weekly_hours AS INT) AS horascontratuais,
    document_label(racacor) AS racacor,
    document_label(sexo) AS sexo,
    document_label(tipoempregador) AS tipo_empregador,
    document_label(tipoestabelecimento) AS tipo_estabelecimento,
    document_label(tipomovimentacao) AS tipo_movimentacao,
    document_label(tipodedeficiencia) AS tipo_de_deficiencia,
    document_label(indtrabintermitente) AS ind_trab_intermitente,
    document_label(indtrabparcial) AS ind_trab_parcial,
    pay AS salario,
    document_label(indicadoraprendiz) AS ind_aprendiz,
    document_label(origemdainformacao) AS origem_da_informacao,
    document_label(indicadordeforadoprazo) AS ind_de_fora_doprazo,
    document_label(unidadesalariocodigo) AS unidade_salario,
    hire AS admissoes,
    1 - hire AS desligamentos,
    data_movimentacao,
    month(data_movimentacao)::VARCHAR AS mes,
    ano::VARCHAR AS ano
FROM current_rows
