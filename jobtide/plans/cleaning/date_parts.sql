SELECT ano::VARCHAR AS ano, month(data_movimentacao)::VARCHAR AS mes, count(*) AS row_count
FROM current_rows
GROUP BY ALL
