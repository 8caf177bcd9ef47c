SELECT data_movimentacao, tipo_movimentacao, count(*) AS desligamentos,
    count(*) / sum(count(*)) OVER (PARTITION BY data_movimentacao) AS month_share
FROM (SELECT data_movimentacao, sheet_label(tipomovimentacao) AS tipo_movimentacao FROM current_rows WHERE hire = 0)
GROUP BY 1, 2
