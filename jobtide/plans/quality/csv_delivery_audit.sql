SELECT file_path, len(header)::INT AS header_fields, len(widths) AS records,
    len([width FOR width IN widths IF width < len(header)]) AS short_lines,
    len([width FOR width IN widths IF width > len(header)]) AS long_lines,
    CASE WHEN len(header) > 0 THEN nullif(min(file_path) OVER (PARTITION BY file_bytes), file_path) END AS copy_of
FROM (
    SELECT *, coalesce([len(string_split(line, ';')) FOR line IN lines[2:] IF line <> ''], []) AS widths
    FROM raw_texts)
