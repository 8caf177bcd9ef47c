SELECT partition_0, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(whole(text)) AS whole_count,
    max(length(text))::INT AS max_length, count(DISTINCT text) AS distinct_values
FROM movements UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (partition_0, partition_1))))
GROUP BY ALL
