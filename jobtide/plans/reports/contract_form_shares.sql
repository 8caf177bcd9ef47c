SELECT data_movimentacao, count(*) AS admissoes,
    avg(CASE on_call WHEN '1' THEN 1 WHEN '0' THEN 0 END) AS on_call_share,
    avg(CASE reduced WHEN '1' THEN 1 WHEN '0' THEN 0 END) AS reduced_share,
    avg(CASE apprentice WHEN '1' THEN 1 WHEN '0' THEN 0 END) AS apprentice_share,
    avg(weekly_hours) AS mean_hours
FROM all_rows
WHERE hire = 1 AND data_movimentacao IS NOT NULL
GROUP BY 1
