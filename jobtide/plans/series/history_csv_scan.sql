SELECT data_movimentacao, saldo FROM history_fields WHERE data_movimentacao IS NOT NULL AND saldo IS NOT NULL
