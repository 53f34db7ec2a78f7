-- uses: valid_games, valid_appearances, valid_deliveries
WITH fresh AS (
    SELECT *
    FROM valid_deliveries ANTI JOIN valid_games USING (game_id)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY delivery_id) = 1
),
seats AS (
    SELECT username, rating, colour, game_id, false AS delivered FROM valid_appearances
    UNION ALL
    SELECT white_id, white_rating, 'White', game_id, true FROM fresh
    UNION ALL
    SELECT black_id, black_rating, 'Black', game_id, true FROM fresh
)
SELECT username, last(rating ORDER BY colour = 'Black', game_id) AS last_rating, count(*) AS total_games,
       count(*) FILTER (delivered) AS new_games, bool_and(delivered) AS is_new
FROM seats
GROUP BY username
