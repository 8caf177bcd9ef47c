-- The label in the last row of each code of the workbook.
SELECT sheet_name AS domain_name, code_text, CASE WHEN trim(label_text, ' ') <> '' THEN label_text END AS label_text
FROM code_sheets
QUALIFY row_number() OVER (PARTITION BY sheet_name, code_text ORDER BY row_no DESC) = 1
