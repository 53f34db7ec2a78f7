-- uses: health_values
WITH cells AS MATERIALIZED (
    SELECT row_id, name, value - min(value) OVER (PARTITION BY name) AS value FROM health_values
),
plain AS (
    SELECT x.name, count(*) AS n,
           nullif(corr(x.value, life.value), 'NaN') AS r,
           nullif(corr(x.value, school.value), 'NaN') AS a,
           nullif(corr(life.value, school.value), 'NaN') AS b
    FROM cells x
    JOIN cells life ON life.row_id = x.row_id AND life.name = 'life_expectancy'
    JOIN cells school ON school.row_id = x.row_id AND school.name = 'schooling'
    WHERE x.value + life.value + school.value IS NOT NULL
    GROUP BY x.name
)
SELECT name AS indicator, coalesce(n, 0) AS n, r, (r - a * b) / nullif(sqrt((1 - a * a) * (1 - b * b)), 0) AS partial_r
FROM (SELECT DISTINCT name FROM cells) LEFT JOIN plain USING (name)
WHERE name NOT IN ('year', 'survey_round', 'life_expectancy', 'schooling')
