SELECT ano, uf, CASE WHEN saldo > 0 THEN 'gain' ELSE 'loss' END AS direction,
    (row_number() OVER (PARTITION BY ano, uf, direction ORDER BY abs(saldo) DESC, cbo2002ocupacao))::INT AS place,
    cbo2002ocupacao, sheet_label(cbo2002ocupacao) AS ocupacao, saldo
FROM (
    SELECT ano, uf, cbo2002ocupacao, sum(2 * hire - 1)::BIGINT AS saldo
    FROM current_rows
    WHERE ano IS NOT NULL AND trim(uf, ' ') <> '' AND trim(cbo2002ocupacao, ' ') <> ''
    GROUP BY ALL)
WHERE saldo <> 0
QUALIFY place <= 10
