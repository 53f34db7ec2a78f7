-- uses: distinct_games
WITH seats AS (
    SELECT white_id AS username, game_id, 'White' AS colour, white_rating AS rating FROM distinct_games
    UNION ALL
    SELECT black_id, game_id, 'Black', black_rating FROM distinct_games
)
SELECT username, game_id, colour, row_number() OVER career - 1 AS game_number, rating,
       rating - lag(rating) OVER career AS rating_change,
       CASE WHEN game_number >= 4 THEN avg(rating) OVER (career ROWS 4 PRECEDING) END AS rolling_5,
       avg(rating) OVER career AS expanding_avg
FROM seats
WHERE username IS NOT NULL AND rating IS NOT NULL
WINDOW career AS (PARTITION BY username ORDER BY game_id, colour DESC)
QUALIFY count(*) OVER (PARTITION BY username) >= 15
