SELECT * EXCLUDE (
    competenciamov, regiao, uf, secao, subclasse, saldomovimentacao, tamestabjan, competenciadec,
    valorsalariofixo, partition_0, partition_1)
FROM movements
