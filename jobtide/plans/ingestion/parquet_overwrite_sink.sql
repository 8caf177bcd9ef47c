SELECT partition_0, partition_1, count(*) AS row_count FROM movement_reissues GROUP BY ALL
