SELECT file_path, layout, len(header)::INT AS header_fields, line_text, len(fields)::INT AS fields
FROM raw_records
