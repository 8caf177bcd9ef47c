SELECT *, max(data_movimentacao) OVER (PARTITION BY segment_id) AS last_date
FROM positioned
QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY pos DESC) <= 5
