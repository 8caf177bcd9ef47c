SELECT line_no, date_text, data_movimentacao FROM history_fields
