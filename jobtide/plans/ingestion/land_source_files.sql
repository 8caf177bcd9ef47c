SELECT file_path, layout, ano, file_name, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM source_files
