-- The movements of both layouts under shared names.
SELECT 'legacy' AS layout, month_of(competencia_declarada) AS data_movimentacao, municipio AS localizacao_id,
    uf, cbo_2002_ocupacao AS ocupacao_id, cnae_2_0_subclas AS subclasse_id, idade,
    amount(salario_mensal) AS pay, qtd_hora_contrat AS weekly_hours,
    CASE WHEN saldo_mov = 1 THEN 1 ELSE 0 END AS hire,
    ind_trab_intermitente::VARCHAR AS on_call, ind_trab_parcial::VARCHAR AS reduced,
    ind_aprendiz::VARCHAR AS apprentice
FROM legacy_movements
UNION ALL
SELECT 'current', data_movimentacao, localizacao_id, whole(uf), ocupacao_id, whole(subclasse), whole(idade),
    pay, weekly_hours, hire, indtrabintermitente, indtrabparcial, indicadoraprendiz
FROM current_rows
