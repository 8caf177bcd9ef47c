SELECT ocupacao_id, document_label(cbo2002ocupacao) AS ocupacao, document_label(secao) AS secao,
    document_label(subclasse) AS subclasse
FROM kept_occupations
