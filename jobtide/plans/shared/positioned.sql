-- The dated rows of each segment, numbered from 0.
SELECT segment_id,
    (row_number() OVER (PARTITION BY segment_id ORDER BY data_movimentacao, saldo NULLS LAST) - 1)::INT AS pos,
    data_movimentacao, saldo
FROM segment_months
WHERE data_movimentacao IS NOT NULL
