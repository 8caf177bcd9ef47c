WITH trends AS (
    SELECT *, month(data_movimentacao) AS calendar_month,
        CASE WHEN pos BETWEEN 6 AND n - 7 THEN
            (sum(saldo) OVER (in_order ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
                + sum(saldo) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 24 END AS trend
    FROM regular_values
    WHERE n >= 24
    WINDOW in_order AS (PARTITION BY segment_id ORDER BY pos)),
seasons AS (
    SELECT segment_id, calendar_month,
        avg(saldo - trend) - avg(avg(saldo - trend)) OVER (PARTITION BY segment_id) AS seasonal
    FROM trends
    GROUP BY 1, 2)
SELECT segment_id, data_movimentacao, saldo, trend, seasonal, saldo - trend - seasonal AS remainder,
    saldo - seasonal AS adjusted
FROM trends JOIN seasons USING (segment_id, calendar_month)
