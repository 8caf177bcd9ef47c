SELECT (row_number() OVER in_order - 1)::INT AS pos, *, saldo - lag(saldo, 12) OVER in_order AS seasonal_diff
FROM (
    SELECT data_movimentacao, 'history' AS source_name, saldo FROM history_fields
    UNION ALL
    SELECT data_movimentacao, 'movements', sum(2 * hire - 1)::BIGINT FROM current_rows GROUP BY 1)
WHERE data_movimentacao IS NOT NULL AND saldo IS NOT NULL
WINDOW in_order AS (ORDER BY data_movimentacao, source_name, saldo)
