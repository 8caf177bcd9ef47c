SELECT *, count(*) AS row_count
FROM (
    SELECT 'fact' AS table_name, ano::VARCHAR AS first_partition, month(data_movimentacao)::VARCHAR AS second_partition
    FROM current_rows
    UNION ALL
    SELECT 'dim_location', nullif(document_label(regiao), ''), nullif(document_label(uf), '') FROM kept_locations
    UNION ALL
    SELECT 'dim_occupation', nullif(document_label(secao), ''), NULL FROM kept_occupations)
GROUP BY ALL
