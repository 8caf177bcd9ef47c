SELECT uf, data_movimentacao,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos, sum(2 * hire - 1)::BIGINT AS saldo
FROM current_rows
GROUP BY ALL
