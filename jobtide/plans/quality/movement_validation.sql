WITH checked AS (
    SELECT partition_0, partition_1,
        data_movimentacao IS NULL AS bad_month,
        coalesce(saldomovimentacao NOT IN ('1', '-1'), true) AS bad_sign,
        localizacao_id IS NULL AS bad_location,
        ocupacao_id IS NULL AS bad_occupation,
        is_amount(salario) IS NOT TRUE AS bad_salary,
        is_amount(horascontratuais) IS NOT TRUE AS bad_hours,
        bad_month OR bad_sign OR bad_location OR bad_occupation OR bad_salary OR bad_hours AS failed_rows,
        NOT failed_rows AS passed_rows
    FROM current_rows)
SELECT partition_0, partition_1, count(*) AS row_count, sum(COLUMNS('bad_|_rows')::INT)::BIGINT
FROM checked
GROUP BY partition_0, partition_1
