SELECT partition_0, partition_1, count(*) AS row_count
FROM (SELECT * FROM movements UNION ALL SELECT * FROM movement_reissues)
GROUP BY ALL
