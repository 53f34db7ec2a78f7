WITH padded AS (
    -- A row without values lists every column, even if the table is empty.
    SELECT * FROM health_indicators UNION ALL BY NAME SELECT NULL AS area
),
numbered AS (
    SELECT row_number() OVER () AS row_id, COLUMNS(* EXCLUDE (area, country, status))::DOUBLE FROM padded
)
SELECT row_id, name, CASE WHEN isfinite(number) THEN number END AS value
FROM numbered UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(* EXCLUDE (row_id))))
