SELECT sheet_name, code_text, first(filled ORDER BY row_no DESC) AS label_text, max(row_no) AS row_no,
    count(*) AS versions, count(DISTINCT filled) AS distinct_labels
FROM (SELECT *, CASE WHEN trim(label_text, ' ') <> '' THEN label_text END AS filled FROM code_sheets)
WHERE code_text IS NOT NULL
GROUP BY sheet_name, code_text
