-- uses: game_measures
WITH plain AS (
    SELECT * FROM game_measures WHERE measure IN ('turns', 'rating_gap')
),
transformed AS (
    SELECT measure, 'none' AS transform, value FROM plain
    UNION ALL
    SELECT measure, 'sqrt', sqrt(value) FROM plain WHERE value >= 0
    UNION ALL
    SELECT measure, 'log', ln(1 + value) FROM plain WHERE value > -1
),
skews AS (
    SELECT measure, transform, count(*) AS n,
           CASE WHEN n < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END AS skewness
    FROM transformed
    GROUP BY measure, transform
)
SELECT *, abs(skewness) = min(abs(skewness)) OVER (PARTITION BY measure) AS least_skewed FROM skews
