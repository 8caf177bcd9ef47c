SELECT
    field('competenciamov') AS competenciamov,
    field('regiao') AS regiao,
    field('uf') AS uf,
    field('municipio') AS municipio,
    field('secao') AS secao,
    field('subclasse') AS subclasse,
    field('saldomovimentacao') AS saldomovimentacao,
    field('cbo2002ocupacao') AS cbo2002ocupacao,
    field('categoria') AS categoria,
    field('graudeinstrucao') AS graudeinstrucao,
    field('idade') AS idade,
    field('horascontratuais') AS horascontratuais,
    field('racacor') AS racacor,
    field('sexo') AS sexo,
    field('tipoempregador') AS tipoempregador,
    field('tipoestabelecimento') AS tipoestabelecimento,
    field('tipomovimentacao') AS tipomovimentacao,
    field('tipodedeficiencia') AS tipodedeficiencia,
    field('indtrabintermitente') AS indtrabintermitente,
    field('indtrabparcial') AS indtrabparcial,
    field('salario') AS salario,
    field('tamestabjan') AS tamestabjan,
    field('indicadoraprendiz') AS indicadoraprendiz,
    field('origemdainformacao') AS origemdainformacao,
    field('competenciadec') AS competenciadec,
    field('indicadordeforadoprazo') AS indicadordeforadoprazo,
    field('unidadesalariocodigo') AS unidadesalariocodigo,
    field('valorsalariofixo') AS valorsalariofixo,
    partition_0,
    partition_1
FROM raw_records
WHERE layout = 'current' AND delivered
