-- uses: distinct_games
WITH plain AS (
    SELECT 'turns' AS measure, turns::DOUBLE AS value FROM distinct_games
    UNION ALL
    SELECT 'rating_gap', abs(white_rating - black_rating) FROM distinct_games
)
SELECT * FROM plain WHERE value IS NOT NULL
UNION ALL
SELECT 'sqrt_' || measure, sqrt(value) FROM plain WHERE value >= 0
