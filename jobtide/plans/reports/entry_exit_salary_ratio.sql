SELECT data_movimentacao, secao, count(*) FILTER (hire = 1) AS paid_hires,
    count(*) FILTER (hire = 0) AS paid_dismissals, avg(pay) FILTER (hire = 1) AS entry_salary,
    avg(pay) FILTER (hire = 0) AS exit_salary, entry_salary / exit_salary AS salary_ratio
FROM current_rows
WHERE pay > 0
GROUP BY 1, 2
