-- uses: stored_games
SELECT white_id, game_id, white_rating, lag(white_rating) OVER (player ORDER BY game_id) AS prev_rating
FROM stored_games
WINDOW player AS (PARTITION BY white_id)
QUALIFY count(*) OVER player >= 5
