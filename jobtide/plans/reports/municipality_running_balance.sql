WITH sums AS (
    SELECT localizacao_id, data_movimentacao, sum(2 * hire - 1) AS change
    FROM current_rows
    WHERE localizacao_id IS NOT NULL AND data_movimentacao IS NOT NULL
    GROUP BY ALL),
calendar AS (SELECT generate_series(min(data_movimentacao), max(data_movimentacao), INTERVAL 1 MONTH) FROM sums),
grid AS (
    SELECT localizacao_id, unnest((SELECT * FROM calendar))::DATE AS data_movimentacao
    FROM (SELECT DISTINCT localizacao_id FROM sums))
SELECT localizacao_id, data_movimentacao, saldo,
    (sum(saldo) OVER (PARTITION BY localizacao_id, year(data_movimentacao) ORDER BY data_movimentacao))::BIGINT
        AS saldo_ytd,
    CASE WHEN row_number() OVER in_order >= 12 THEN (sum(saldo) OVER (in_order ROWS 11 PRECEDING))::BIGINT END
        AS saldo_12m,
    saldo - lag(saldo, 12) OVER in_order AS seasonal_diff
FROM (SELECT *, coalesce(change, 0)::BIGINT AS saldo FROM grid LEFT JOIN sums USING (localizacao_id, data_movimentacao))
WINDOW in_order AS (PARTITION BY localizacao_id ORDER BY data_movimentacao)
