WITH loaded AS (SELECT * FROM movements SEMI JOIN movement_reissues USING (partition_0, partition_1)),
fates AS (
    SELECT *, 0 AS effect FROM (SELECT * FROM loaded INTERSECT ALL SELECT * FROM movement_reissues)
    UNION ALL
    SELECT *, 1 FROM (SELECT * FROM movement_reissues EXCEPT ALL SELECT * FROM loaded)
    UNION ALL
    SELECT *, -1 FROM (SELECT * FROM loaded EXCEPT ALL SELECT * FROM movement_reissues))
SELECT partition_0, partition_1, month_of(competenciamov) AS data_movimentacao,
    count(*) FILTER (effect = 0) AS kept, count(*) FILTER (effect = 1) AS added,
    count(*) FILTER (effect = -1) AS removed,
    sum(CASE WHEN saldomovimentacao = '1' THEN effect ELSE -effect END)::BIGINT AS saldo_change
FROM fates
GROUP BY ALL
