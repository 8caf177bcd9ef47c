-- Each legacy record under the bronze names and types.
SELECT
    whole(admitidos_desligados) AS admitidos_desligados,
    whole(competencia_declarada) AS competencia_declarada,
    whole(municipio) AS municipio,
    whole(ano_declarado) AS ano_declarado,
    whole(cbo_2002_ocupacao) AS cbo_2002_ocupacao,
    whole(cnae_1_0_classe) AS cnae_1_0_classe,
    whole(cnae_2_0_classe) AS cnae_2_0_classe,
    whole(cnae_2_0_subclas) AS cnae_2_0_subclas,
    whole(faixa_empr_inicio_jan) AS faixa_empr_inicio_jan,
    whole(grau_instrucao) AS grau_instrucao,
    whole(qtd_hora_contrat) AS qtd_hora_contrat,
    whole(ibge_subsetor) AS ibge_subsetor,
    whole(idade) AS idade,
    whole(ind_aprendiz) AS ind_aprendiz,
    whole(ind_portador_defic) AS ind_portador_defic,
    whole(racacor) AS racacor,
    salario_mensal,
    whole(saldo_mov) AS saldo_mov,
    whole(sexo) AS sexo,
    tempo_emprego,
    whole(tipo_estab) AS tipo_estab,
    whole(tipo_defic) AS tipo_defic,
    whole(tipo_mov_desagregado) AS tipo_mov_desagregado,
    whole(uf) AS uf,
    whole(ind_trab_parcial) AS ind_trab_parcial,
    whole(ind_trab_intermitente) AS ind_trab_intermitente,
    partition_0,
    partition_1
FROM legacy_fields
