SELECT ano, grouping(sexo, racacor, graudeinstrucao, age_decade)::INT AS rolled_up,
    sexo, racacor, graudeinstrucao, age_decade,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos, sum(2 * hire - 1)::BIGINT AS saldo
FROM (
    SELECT ano, hire, sheet_label(sexo) AS sexo, sheet_label(racacor) AS racacor,
        sheet_label(graudeinstrucao) AS graudeinstrucao,
        CASE WHEN whole(idade) BETWEEN 0 AND 119 THEN (whole(idade) // 10 * 10)::INT END AS age_decade
    FROM current_rows)
GROUP BY ano, CUBE (sexo, racacor, graudeinstrucao, age_decade)
