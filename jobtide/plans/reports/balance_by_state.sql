SELECT data_movimentacao, place.regiao, place.uf,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos, sum(2 * hire - 1)::BIGINT AS saldo
FROM current_rows
LEFT JOIN (SELECT localizacao_id, sheet_label(regiao) AS regiao, sheet_label(uf) AS uf FROM kept_locations) AS place
    USING (localizacao_id)
GROUP BY ALL
