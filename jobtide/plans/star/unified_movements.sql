SELECT layout, data_movimentacao, localizacao_id, uf, ocupacao_id, subclasse_id, idade, pay AS salario,
    weekly_hours AS horascontratuais, hire AS admissoes, 1 - hire AS desligamentos
FROM all_rows
