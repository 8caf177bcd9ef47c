-- The monthly files of the download tree.
SELECT *, split_part(file_path, '/', 1) AS layout, TRY_CAST(split_part(file_path, '/', 2) AS INT) AS ano,
    split_part(file_path, '/', -1) AS file_name
FROM landing_files
WHERE regexp_full_match(file_path, 'legacy/201[0-9]/[^/]+|current/202[0-3]/[^/]+/[^/]*MOV[^/]*')
