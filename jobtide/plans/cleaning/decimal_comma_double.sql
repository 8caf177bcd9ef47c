SELECT salario, count(*) AS row_count, pay AS amount FROM current_rows GROUP BY ALL
