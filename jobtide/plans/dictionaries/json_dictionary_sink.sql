SELECT domain_name, code_text, folded(label_text) AS label_text FROM sheet_labels WHERE code_text IS NOT NULL
