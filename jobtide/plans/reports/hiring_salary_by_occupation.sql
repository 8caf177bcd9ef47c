SELECT ano, ocupacao_id, sexo, count(*) AS admissoes, count(paid) AS paid_hires, avg(paid) AS mean_salary,
    median(paid) AS median_salary
FROM (
    SELECT ano, ocupacao_id, sheet_label(sexo) AS sexo, CASE WHEN pay > 0 THEN pay END AS paid
    FROM current_rows
    WHERE hire = 1)
GROUP BY ALL
