SELECT ocupacao_id, sheet_label(cbo2002ocupacao) AS ocupacao, sheet_label(secao) AS secao,
    sheet_label(subclasse) AS subclasse
FROM kept_occupations
