WITH dated AS (
    SELECT *, month_of(period) AS delivery_month
    FROM (
        SELECT layout, folders[2] || folders[3] AS period, len([line FOR line IN lines[2:] IF line <> '']) AS lines,
            make_timestamp(epoch_us(modified_at))::DATE AS arrived
        FROM raw_texts JOIN csv_files USING (file_path)
        WHERE len(folders) = 4 AND length(folders[2]) = 4)
    WHERE delivery_month IS NOT NULL),
due AS (
    SELECT 'legacy' AS layout, unnest(generate_series(DATE '2010-01-01', DATE '2019-12-01', INTERVAL 1 MONTH))::DATE
        AS delivery_month, true AS is_due
    UNION ALL
    SELECT 'current', unnest(generate_series(DATE '2020-01-01', max(delivery_month), INTERVAL 1 MONTH))::DATE, true
    FROM dated WHERE layout = 'current')
SELECT layout, delivery_month,
    CASE WHEN is_due IS NULL THEN 'unexpected' WHEN count(lines) = 0 THEN 'missing' WHEN sum(lines) = 0 THEN 'empty'
        ELSE 'ok' END AS status,
    count(lines) AS files, coalesce(sum(lines), 0)::BIGINT AS records,
    (min(arrived) - last_day(delivery_month))::INT AS first_delay_days,
    (max(arrived) - last_day(delivery_month))::INT AS last_delay_days
FROM dated FULL JOIN due USING (layout, delivery_month)
GROUP BY layout, delivery_month, is_due
