SELECT * FROM segment_months ORDER BY segment_id, data_movimentacao NULLS LAST, saldo NULLS LAST
