-- The smallest codes of each municipality.
SELECT localizacao_id, municipio, uf, regiao
FROM current_rows
WHERE localizacao_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY localizacao_id ORDER BY municipio, uf NULLS LAST, regiao NULLS LAST) = 1
