-- Scaling by the sample size keeps the centred values whole, and cancels in every ratio.
WITH centred AS (
    SELECT *, (n - 13) * saldo - sum(saldo) OVER (PARTITION BY segment_id) AS offset_value
    FROM regular_values
    WHERE pos >= 13),
products AS (
    SELECT segment_id, (later.pos - own.pos)::INT AS lag_no, (own.n - 13)::INT AS m,
        sum(own.offset_value * later.offset_value) AS total
    FROM centred AS own JOIN centred AS later USING (segment_id)
    WHERE later.pos - own.pos BETWEEN 0 AND 40
    GROUP BY ALL),
correlations AS (
    SELECT segment_id, products.lag_no, products.m, products.total / squares.total AS coefficient
    FROM products JOIN products AS squares USING (segment_id)
    WHERE squares.lag_no = 0 AND squares.total > 0)
SELECT *, coalesce(1.959964 * sqrt((2 * sum(coefficient ^ 2) OVER earlier - 1) / m), 0) AS band_95
FROM correlations
WINDOW earlier AS (PARTITION BY segment_id ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
