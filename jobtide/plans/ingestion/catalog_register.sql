SELECT partition_0, partition_1, count(*) AS row_count FROM legacy_movements GROUP BY ALL
