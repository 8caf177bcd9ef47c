SELECT localizacao_id, document_label(municipio) AS municipio, document_label(uf) AS uf,
    document_label(regiao) AS regiao
FROM kept_locations
