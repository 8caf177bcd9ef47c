SELECT ano, regiao, secao, sexo,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos, sum(2 * hire - 1)::BIGINT AS saldo,
    avg(pay) AS mean_salary
FROM (SELECT ano, localizacao_id, ocupacao_id, hire, pay, nullif(document_label(sexo), '') AS sexo FROM current_rows)
LEFT JOIN (SELECT localizacao_id, nullif(document_label(regiao), '') AS regiao FROM kept_locations)
    USING (localizacao_id)
LEFT JOIN (SELECT ocupacao_id, nullif(document_label(secao), '') AS secao FROM kept_occupations)
    USING (ocupacao_id)
GROUP BY ALL
