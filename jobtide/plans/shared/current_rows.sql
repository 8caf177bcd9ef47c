-- Each current movement with what its text means.
SELECT *,
    month_of(competenciamov) AS data_movimentacao,
    year(data_movimentacao)::INT AS ano,
    whole(municipio) AS localizacao_id,
    whole(cbo2002ocupacao) AS ocupacao_id,
    amount(salario) AS pay,
    truncated(horascontratuais) AS weekly_hours,
    CASE WHEN saldomovimentacao = '1' THEN 1 ELSE 0 END AS hire
FROM movements
