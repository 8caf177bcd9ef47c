SELECT ano,
    CASE grouping(place.regiao, place.uf, place.localizacao_id)
        WHEN 7 THEN 'nation' WHEN 3 THEN 'region' WHEN 1 THEN 'state' ELSE 'municipality' END AS geo_level,
    place.regiao, place.uf, place.localizacao_id,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos, sum(2 * hire - 1)::BIGINT AS saldo
FROM current_rows LEFT JOIN kept_locations AS place USING (localizacao_id)
GROUP BY ano, ROLLUP (place.regiao, place.uf, place.localizacao_id)
