WITH cells AS (
    SELECT unnest(header) AS field, NULL AS text FROM raw_texts WHERE layout = 'legacy' AND len(folders) = 4
    UNION ALL
    SELECT unnest(header), nullif(unnest(fields), '') FROM raw_records WHERE layout = 'legacy' AND delivered)
SELECT lower(field) AS column_name,
    CASE WHEN count(text) > 0 AND count(text) = count(whole(text)) THEN 'bigint' ELSE 'string' END AS data_type,
    false AS is_partition, count(text) AS filled_values, count(whole(text)) AS whole_values
FROM cells
WHERE field IS NOT NULL
GROUP BY 1
UNION ALL
SELECT unnest(['partition_0', 'partition_1']), 'string', true, NULL, NULL
