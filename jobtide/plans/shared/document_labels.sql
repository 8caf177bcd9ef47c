-- The labels of the JSON dictionary in force.
SELECT domain_name, code_text, label_text FROM document_entries WHERE in_force
