-- Each line of the history file with its date and balance.
SELECT line_no, date_text, whole(saldo_text) AS saldo,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d([ T][0-9:.]+)?')
        THEN TRY_CAST(date_text[:10] AS DATE) END AS data_movimentacao
FROM (
    SELECT line_no, string_split(line_text, ',')[2] AS date_text, string_split(line_text, ',')[5] AS saldo_text
    FROM history_lines)
