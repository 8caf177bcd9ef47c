WITH uses AS (
    SELECT 'location' AS dimension_name, localizacao_id AS dimension_id, [own.uf, own.regiao] AS pair,
        [kept.uf, kept.regiao] AS kept_pair
    FROM current_rows AS own JOIN kept_locations AS kept USING (localizacao_id)
    UNION ALL
    SELECT 'occupation', ocupacao_id, [own.secao, own.subclasse], [kept.secao, kept.subclasse]
    FROM current_rows AS own JOIN kept_occupations AS kept USING (ocupacao_id))
SELECT dimension_name, dimension_id, count(DISTINCT pair) AS variants, count(*) AS row_count,
    kept_pair[1] AS kept_first, kept_pair[2] AS kept_second,
    count(*) FILTER (pair IS DISTINCT FROM kept_pair) AS misfiled_rows
FROM uses
GROUP BY dimension_name, dimension_id, kept_pair
HAVING variants > 1
