SELECT file_path, layout, ano, file_name, size_bytes FROM source_files WHERE file_path ILIKE '%.7z'
