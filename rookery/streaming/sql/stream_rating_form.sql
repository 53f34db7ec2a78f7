-- uses: valid_deliveries
WITH own_games AS (
    SELECT white_id, game_id, arg_max(white_rating, delivery_id) AS rating
    FROM valid_deliveries
    GROUP BY white_id, game_id
    QUALIFY row_number() OVER (PARTITION BY white_id ORDER BY game_id DESC) <= 5
)
SELECT white_id, max(game_id) AS last_game_id, arg_max(rating, game_id) AS last_rating, count(*) AS recent_games,
       CASE WHEN count(*) = 5 THEN avg(rating) END AS rolling_5
FROM own_games
GROUP BY white_id
