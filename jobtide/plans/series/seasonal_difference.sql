SELECT own.*, own.saldo - earlier.saldo AS seasonal_diff,
    datediff('month', earlier.data_movimentacao, own.data_movimentacao) = 12 AS aligned
FROM positioned AS own
LEFT JOIN positioned AS earlier ON earlier.segment_id = own.segment_id AND earlier.pos = own.pos - 12
