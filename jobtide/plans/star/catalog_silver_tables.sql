SELECT table_name, partition_columns, count(DISTINCT folder) AS partitions, count(*) AS row_count
FROM (
    SELECT 'fact' AS table_name, 'ano,mes' AS partition_columns, [data_movimentacao::VARCHAR] AS folder
    FROM current_rows
    UNION ALL
    SELECT 'dim_location', 'regiao,uf', [nullif(document_label(regiao), ''), nullif(document_label(uf), '')]
    FROM kept_locations
    UNION ALL
    SELECT 'dim_occupation', 'secao', [nullif(document_label(secao), '')] FROM kept_occupations)
GROUP BY ALL
