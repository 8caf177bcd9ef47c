WITH older AS (SELECT * FROM document_entries WHERE NOT in_force),
newer AS (
    SELECT unnest((SELECT list(file_path ORDER BY file_path)[2:] FROM code_documents)) AS file_path, *
    FROM document_labels)
SELECT file_path, domain_name, code_text,
    CASE WHEN older.code_text IS NULL THEN 'added' WHEN newer.code_text IS NULL THEN 'removed'
        ELSE 'relabelled' END AS change_kind,
    older.label_text AS old_label, newer.label_text AS new_label
FROM older FULL JOIN newer USING (file_path, domain_name, code_text)
WHERE change_kind <> 'relabelled' OR old_label IS DISTINCT FROM new_label
