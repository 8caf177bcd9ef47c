SELECT data_movimentacao,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos, sum(2 * hire - 1)::BIGINT AS saldo
FROM all_rows
WHERE layout = 'legacy' AND data_movimentacao IS NOT NULL
GROUP BY 1
