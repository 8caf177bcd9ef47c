SELECT * FROM document_entries
