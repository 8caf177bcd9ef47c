-- The usable rows of the segments in which no month is repeated or skipped.
SELECT segment_id, data_movimentacao, saldo, count(*) OVER segment AS n,
    row_number() OVER (PARTITION BY segment_id ORDER BY data_movimentacao) - 1 AS pos
FROM segment_months
WHERE data_movimentacao IS NOT NULL AND saldo IS NOT NULL
WINDOW segment AS (PARTITION BY segment_id)
QUALIFY n = count(DISTINCT date_trunc('month', data_movimentacao)) OVER segment
    AND n = 1 + datediff('month', min(data_movimentacao) OVER segment, max(data_movimentacao) OVER segment)
