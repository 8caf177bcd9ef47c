WITH latest AS (
    SELECT whole(municipio) AS localizacao_id, municipio, uf, regiao
    FROM movement_reissues
    WHERE localizacao_id IS NOT NULL AND uf IS NOT NULL AND regiao IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY localizacao_id ORDER BY partition_0 DESC, partition_1 DESC, municipio, uf, regiao) = 1),
merged AS (
    SELECT latest.*,
        CASE WHEN held.localizacao_id IS NULL THEN 'inserted'
            WHEN held.uf = latest.uf AND held.regiao = latest.regiao THEN 'unchanged'
            ELSE 'updated' END AS change_kind
    FROM latest LEFT JOIN kept_locations AS held ON held.localizacao_id = latest.localizacao_id
    UNION ALL
    SELECT *, 'unchanged' FROM kept_locations ANTI JOIN latest USING (localizacao_id))
SELECT localizacao_id, sheet_label(municipio) AS municipio, sheet_label(uf) AS uf, sheet_label(regiao) AS regiao,
    change_kind
FROM merged
