SELECT data_movimentacao, count(*) AS source_rows, count(*) AS fact_rows, count(*) AS joined_rows,
    count(*) - count(localizacao_id) AS without_location, count(*) - count(ocupacao_id) AS without_occupation,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos
FROM current_rows
GROUP BY 1
