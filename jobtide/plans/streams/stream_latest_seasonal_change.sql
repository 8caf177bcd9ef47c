WITH months AS (
    SELECT segment_id, date_trunc('month', data_movimentacao)::DATE AS first_day, max(saldo) AS saldo
    FROM segment_months
    WHERE data_movimentacao IS NOT NULL AND saldo IS NOT NULL
    GROUP BY ALL)
SELECT own.segment_id, own.first_day AS data_movimentacao, own.saldo, earlier.saldo AS saldo_year_before,
    own.saldo - earlier.saldo AS seasonal_diff, count(*) OVER (PARTITION BY own.segment_id) AS months_seen
FROM months AS own
LEFT JOIN months AS earlier
    ON earlier.segment_id = own.segment_id AND earlier.first_day = own.first_day - INTERVAL 1 YEAR
QUALIFY own.first_day = max(own.first_day) OVER (PARTITION BY own.segment_id)
