WITH months AS (
    SELECT segment_id, date_trunc('month', data_movimentacao)::DATE AS first_day, count(*) AS copies,
        count(DISTINCT saldo) AS versions
    FROM segment_months
    WHERE data_movimentacao IS NOT NULL AND saldo IS NOT NULL
    GROUP BY ALL)
SELECT segment_id, row_count, (row_count - coalesce(sum(copies), 0))::BIGINT AS unusable_rows,
    min(first_day) AS first_month, max(first_day) AS last_month, count(first_day) AS months_present,
    coalesce(datediff('month', first_month, last_month) + 1 - months_present, 0) AS months_missing,
    count(*) FILTER (copies > 1) AS months_repeated, count(*) FILTER (versions > 1) AS months_conflicting,
    months_present > 0 AND months_missing = 0 AND months_repeated = 0 AS is_regular
FROM (SELECT segment_id, count(*) AS row_count FROM segment_months GROUP BY 1) LEFT JOIN months USING (segment_id)
GROUP BY segment_id, row_count
