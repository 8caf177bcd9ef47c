SELECT localizacao_id, year(data_movimentacao)::INT AS ano, count(*) AS admissoes,
    count(DISTINCT ocupacao_id) AS occupations
FROM all_rows
WHERE hire = 1 AND data_movimentacao IS NOT NULL AND localizacao_id > 0 AND ocupacao_id > 0
GROUP BY ALL
