SELECT saldomovimentacao, count(*) AS row_count, hire AS admissoes, 1 - hire AS desligamentos
FROM current_rows
GROUP BY ALL
