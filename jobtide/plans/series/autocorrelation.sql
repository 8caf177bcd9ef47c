-- Scaling by the sample size keeps the centred values whole, and cancels in every ratio.
WITH centred AS (SELECT *, n * saldo - sum(saldo) OVER (PARTITION BY segment_id) AS offset_value FROM regular_values),
products AS (
    SELECT segment_id, (later.pos - own.pos)::INT AS lag_no, own.n::INT AS n,
        sum(own.offset_value * later.offset_value) AS total
    FROM centred AS own JOIN centred AS later USING (segment_id)
    WHERE later.pos >= own.pos
    GROUP BY ALL)
SELECT segment_id, products.lag_no, products.n, products.total / squares.total AS coefficient,
    1.959964 / sqrt(products.n) AS band_95, 2.575829 / sqrt(products.n) AS band_99
FROM products JOIN products AS squares USING (segment_id)
WHERE squares.lag_no = 0 AND squares.total > 0 AND products.lag_no > 0
