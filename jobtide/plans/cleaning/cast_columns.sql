SELECT whole(municipio) AS municipio, whole(cbo2002ocupacao) AS cbo2002ocupacao,
    TRY_CAST(whole(idade) AS INT) AS idade, amount(valorsalariofixo) AS valorsalariofixo
FROM movements
