SELECT localizacao_id, ocupacao_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM current_rows
WHERE localizacao_id IS NOT NULL AND ocupacao_id IS NOT NULL
GROUP BY 1, 2
QUALIFY 1000 * estimated_rows >= total_rows
