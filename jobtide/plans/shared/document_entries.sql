-- Every entry of every JSON dictionary.
SELECT file_path, domain_name, unnest(map_keys(codes)) AS code_text, unnest(map_values(codes)) AS label_text,
    file_path = (SELECT min(file_path) FROM code_documents) AS in_force
FROM (
    SELECT file_path, unnest(map_keys(domains)) AS domain_name, unnest(map_values(domains)) AS codes
    FROM (
        SELECT file_path, TRY_CAST(TRY_CAST(json_text AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS domains
        FROM code_documents))
