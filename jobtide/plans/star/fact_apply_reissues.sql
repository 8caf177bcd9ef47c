WITH versions AS (
    SELECT *, true AS stays, false AS touched
    FROM movements ANTI JOIN movement_reissues USING (partition_0, partition_1)
    UNION ALL
    SELECT *, false, true FROM movements SEMI JOIN movement_reissues USING (partition_0, partition_1)
    UNION ALL
    SELECT *, true, true FROM movement_reissues),
marked AS (
    SELECT *, month_of(competenciamov) AS first_day, CASE WHEN saldomovimentacao = '1' THEN 1 ELSE 0 END AS hire,
        bool_or(touched) OVER (PARTITION BY first_day) AS rewritten
    FROM versions)
SELECT year(first_day)::VARCHAR AS ano, month(first_day)::VARCHAR AS mes,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos,
    sum(amount(salario)) AS salario_total, rewritten
FROM marked
WHERE stays
GROUP BY ALL
