SELECT horascontratuais, count(*) AS row_count, TRY_CAST(weekly_hours AS INT) AS hours FROM current_rows GROUP BY ALL
