-- Each raw file as its lines, with the fields of its header.
SELECT *, CASE WHEN octet_length(file_bytes) > 0 THEN string_split(lines[1], ';') ELSE [] END AS header
FROM (
    SELECT file_path, file_bytes, string_split(file_path, '/') AS folders, folders[1] AS layout,
        regexp_split_to_array(
            CASE layout
                WHEN 'current' THEN ltrim(decode(file_bytes), chr(65279))
                ELSE array_to_string(
                    [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '')
            END, '\r?\n') AS lines
    FROM csv_files
    WHERE file_path LIKE 'legacy/%' OR file_path LIKE 'current/%')
