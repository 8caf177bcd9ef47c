SELECT *,
    (sum(saldo) OVER in_order)::BIGINT AS saldo_known,
    coalesce(sum(saldo) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)::BIGINT AS saldo_to_come
FROM (
    SELECT data_movimentacao, declared_month,
        datediff('month', data_movimentacao, declared_month)::INT AS delay_months, count(*) AS row_count,
        count(*) FILTER (indicadordeforadoprazo = '1') AS flagged_late, sum(2 * hire - 1)::BIGINT AS saldo
    FROM (SELECT *, month_of(competenciadec) AS declared_month FROM current_rows)
    WHERE data_movimentacao IS NOT NULL AND declared_month IS NOT NULL
    GROUP BY 1, 2)
WINDOW in_order AS (PARTITION BY data_movimentacao ORDER BY declared_month)
