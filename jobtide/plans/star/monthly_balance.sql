SELECT data_movimentacao, sum(2 * hire - 1)::BIGINT AS saldo FROM current_rows GROUP BY 1 ORDER BY 1 NULLS LAST
