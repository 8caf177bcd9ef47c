-- The smallest codes of each occupation.
SELECT ocupacao_id, cbo2002ocupacao, secao, subclasse
FROM current_rows
WHERE ocupacao_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ocupacao_id ORDER BY cbo2002ocupacao, secao NULLS LAST, subclasse NULLS LAST) = 1
