SELECT ano::VARCHAR AS ano, month(data_movimentacao)::VARCHAR AS mes, count(*) AS movements,
    least(sum(hire), sum(1 - hire))::BIGINT AS replaced
FROM current_rows
GROUP BY 1, 2
