-- uses: distinct_games
WITH trends AS (
    SELECT white_id, white_rating, row_number() OVER career - 1 AS game_number,
           count(white_rating) OVER recent = 5 AS has_form,
           avg(white_rating) OVER recent AS form, avg(white_rating) OVER career AS career_mean
    FROM distinct_games
    WHERE white_id IS NOT NULL
    WINDOW career AS (PARTITION BY white_id ORDER BY game_id),
           recent AS (PARTITION BY white_id ORDER BY game_id ROWS 4 PRECEDING)
)
SELECT white_id, count(*) AS games,
       max(form) FILTER (has_form) - min(form) FILTER (has_form) AS form_range,
       max(career_mean) FILTER (has_form) - min(career_mean) FILTER (has_form) AS career_range,
       max(white_rating) AS peak_rating,
       first(game_number ORDER BY white_rating DESC, game_number) FILTER (white_rating IS NOT NULL) AS peak_game_number
FROM trends
GROUP BY white_id
HAVING games >= 15
