-- uses: health_values
WITH cells AS MATERIALIZED (
    SELECT row_id, name, value - min(value) OVER (PARTITION BY name) AS value FROM health_values
),
points AS (
    SELECT a.name AS col_a, b.name AS col_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (row_id)
)
SELECT col_a, col_b, count(x) AS pair_count, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM points
GROUP BY col_a, col_b
