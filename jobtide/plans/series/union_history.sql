SELECT layout, uf, data_movimentacao, sum(2 * hire - 1)::BIGINT AS saldo
FROM all_rows
WHERE data_movimentacao IS NOT NULL
GROUP BY ALL
