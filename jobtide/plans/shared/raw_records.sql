-- Each record of the raw files, with its fields and the names that its own header gives them.
SELECT *, string_split(line_text, ';') AS fields
FROM (
    SELECT file_path, layout, len(folders) = 4 AS delivered, folders[2] AS partition_0, folders[3] AS partition_1,
        header, [translate(lower(strip_accents(field)), ' ./', '___') FOR field IN header] AS names,
        unnest(lines[2:]) AS line_text
    FROM raw_texts)
WHERE line_text <> ''
