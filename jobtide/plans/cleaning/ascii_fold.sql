SELECT sheet_name, row_no, label_text, folded(label_text) AS ascii_label FROM code_sheets
