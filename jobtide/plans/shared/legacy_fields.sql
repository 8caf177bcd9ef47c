-- Each legacy record as text under the bronze names.
SELECT partition_0, partition_1,
    field('admitidos_desligados') AS admitidos_desligados,
    field('competencia_declarada') AS competencia_declarada,
    field('municipio') AS municipio,
    field('ano_declarado') AS ano_declarado,
    field('cbo_2002_ocupacao') AS cbo_2002_ocupacao,
    field('cnae_1_0_classe') AS cnae_1_0_classe,
    field('cnae_2_0_classe') AS cnae_2_0_classe,
    field('cnae_2_0_subclas') AS cnae_2_0_subclas,
    field('faixa_empr_inicio_jan') AS faixa_empr_inicio_jan,
    field('grau_instrucao') AS grau_instrucao,
    field('qtd_hora_contrat') AS qtd_hora_contrat,
    field('ibge_subsetor') AS ibge_subsetor,
    field('idade') AS idade,
    field('ind_aprendiz') AS ind_aprendiz,
    field('ind_portador_defic') AS ind_portador_defic,
    field('raca_cor') AS racacor,
    field('salario_mensal') AS salario_mensal,
    field('saldo_mov') AS saldo_mov,
    field('sexo') AS sexo,
    field('tempo_emprego') AS tempo_emprego,
    field('tipo_estab') AS tipo_estab,
    field('tipo_defic') AS tipo_defic,
    field('tipo_mov_desagregado') AS tipo_mov_desagregado,
    field('uf') AS uf,
    field('ind_trab_parcial') AS ind_trab_parcial,
    field('ind_trab_intermitente') AS ind_trab_intermitente
FROM raw_records
WHERE layout = 'legacy' AND delivered
