WITH months AS (
    SELECT segment_id, date_trunc('month', data_movimentacao)::DATE AS first_day, avg(DISTINCT saldo) AS saldo,
        count(*) AS copies
    FROM segment_months
    WHERE data_movimentacao IS NOT NULL AND saldo IS NOT NULL
    GROUP BY ALL),
calendar AS (
    SELECT segment_id, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS wanted
    FROM months
    GROUP BY segment_id)
SELECT calendar.segment_id, wanted AS data_movimentacao,
    earlier.saldo + (later.saldo - earlier.saldo) * datediff('month', earlier.first_day, wanted)
        / greatest(datediff('month', earlier.first_day, later.first_day), 1) AS saldo,
    CASE WHEN wanted > earlier.first_day THEN 'interpolated' WHEN earlier.copies > 1 THEN 'merged'
        ELSE 'published' END AS origin
FROM calendar
ASOF JOIN months AS earlier ON earlier.segment_id = calendar.segment_id AND earlier.first_day <= wanted
ASOF JOIN months AS later ON later.segment_id = calendar.segment_id AND later.first_day >= wanted
