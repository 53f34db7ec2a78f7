-- uses: distinct_games
WITH busiest AS (
    SELECT white_id FROM distinct_games WHERE white_id IS NOT NULL
    GROUP BY white_id HAVING count(*) >= 15 ORDER BY count(*) DESC, white_id LIMIT 1
)
SELECT white_id, game_id, row_number() OVER career - 1 AS game_number, white_rating,
       CASE WHEN count(white_rating) OVER recent = 5 THEN avg(white_rating) OVER recent END AS rolling_5,
       avg(white_rating) OVER career AS expanding_avg,
       white_rating IS NOT NULL AND row_number() OVER (ORDER BY white_rating DESC NULLS LAST, game_id) = 1 AS is_peak
FROM distinct_games SEMI JOIN busiest USING (white_id)
WINDOW career AS (ORDER BY game_id), recent AS (ORDER BY game_id ROWS 4 PRECEDING)
