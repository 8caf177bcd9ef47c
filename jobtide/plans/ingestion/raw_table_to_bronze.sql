SELECT partition_0, partition_1, column_name, count(*) AS row_count, count(text) AS raw_filled,
    count(*) FILTER (number IS NOT NULL OR stays_text AND text IS NOT NULL) AS bronze_filled,
    raw_filled - bronze_filled AS lost_values, min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT *, column_name IN ('salario_mensal', 'tempo_emprego') AS stays_text,
        CASE WHEN NOT stays_text THEN whole(text) END AS number
    FROM legacy_fields UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (partition_0, partition_1)))))
GROUP BY partition_0, partition_1, column_name
