SELECT *, false AS is_future FROM positioned
UNION ALL
SELECT segment_id, (pos + ahead)::INT, (last_date + to_months(ahead::INT))::DATE, NULL, true
FROM (
    SELECT segment_id, max(pos) AS pos, max(data_movimentacao) AS last_date, unnest(range(1, 36)) AS ahead
    FROM positioned
    GROUP BY segment_id)
