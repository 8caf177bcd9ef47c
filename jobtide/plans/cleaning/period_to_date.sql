SELECT competenciamov, count(*) AS row_count, data_movimentacao FROM current_rows GROUP BY ALL
