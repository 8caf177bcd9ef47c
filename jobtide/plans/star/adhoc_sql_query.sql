SELECT ano, regiao, graudeinstrucao, sum(hire)::BIGINT AS admissoes, sum(2 * hire - 1)::BIGINT AS saldo,
    count(DISTINCT localizacao_id) AS municipalities
FROM (SELECT ano, localizacao_id, hire, document_label(graudeinstrucao) AS graudeinstrucao FROM current_rows)
LEFT JOIN (SELECT localizacao_id, nullif(document_label(regiao), '') AS regiao FROM kept_locations)
    USING (localizacao_id)
GROUP BY ALL
