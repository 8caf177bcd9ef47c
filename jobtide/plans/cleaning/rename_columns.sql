SELECT * RENAME (
    municipio AS localizacao_id,
    cbo2002ocupacao AS ocupacao_id,
    tipoempregador AS tipo_empregador,
    tipoestabelecimento AS tipo_estabelecimento,
    tipomovimentacao AS tipo_movimentacao,
    tipodedeficiencia AS tipo_de_deficiencia,
    indtrabintermitente AS ind_trab_intermitente,
    indtrabparcial AS ind_trab_parcial,
    indicadoraprendiz AS ind_aprendiz,
    origemdainformacao AS origem_da_informacao,
    indicadordeforadoprazo AS ind_de_fora_doprazo,
    unidadesalariocodigo AS unidade_salario)
FROM movements
