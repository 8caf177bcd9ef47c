SELECT competenciamov, saldomovimentacao,
    document_label(categoria) AS categoria,
    document_label(graudeinstrucao) AS graudeinstrucao,
    document_label(racacor) AS racacor,
    document_label(sexo) AS sexo,
    document_label(tipoempregador) AS tipoempregador,
    document_label(tipoestabelecimento) AS tipoestabelecimento,
    document_label(tipomovimentacao) AS tipomovimentacao,
    document_label(tipodedeficiencia) AS tipodedeficiencia,
    document_label(indtrabintermitente) AS indtrabintermitente,
    document_label(indtrabparcial) AS indtrabparcial,
    document_label(indicadoraprendiz) AS indicadoraprendiz,
    document_label(origemdainformacao) AS origemdainformacao,
    document_label(indicadordeforadoprazo) AS indicadordeforadoprazo,
    document_label(unidadesalariocodigo) AS unidadesalariocodigo
FROM movements
