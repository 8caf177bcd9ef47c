WITH cells AS (
    UNPIVOT movements
    ON regiao, uf, municipio, secao, subclasse, cbo2002ocupacao, categoria, graudeinstrucao, racacor, sexo,
        tipoempregador, tipoestabelecimento, tipomovimentacao, tipodedeficiencia, indtrabintermitente,
        indtrabparcial, indicadoraprendiz, origemdainformacao, indicadordeforadoprazo, unidadesalariocodigo
    INTO NAME domain_name VALUE code_text)
SELECT domain_name, code_text,
    CASE WHEN count(sheet_labels.code_text) > 0 THEN 'blank_label'
        WHEN domain_name IN (SELECT sheet_name FROM code_sheets) THEN 'unknown_code'
        ELSE 'missing_sheet' END AS reason,
    count(*) AS row_count, min(partition_0 || '/' || partition_1) AS first_delivery
FROM cells LEFT JOIN sheet_labels USING (domain_name, code_text)
WHERE label_text IS NULL
GROUP BY domain_name, code_text
