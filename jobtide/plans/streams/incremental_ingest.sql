SELECT file_path, partition_0, partition_1, count(*) AS records, count(*) FILTER (whole(sign) = 1) AS admissoes,
    records - admissoes AS desligamentos
FROM (SELECT *, field('saldo_mov') AS sign FROM raw_records WHERE layout = 'legacy' AND delivered)
GROUP BY 1, 2, 3
