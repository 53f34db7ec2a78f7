-- uses: valid_appearances
SELECT username,
       last(rating ORDER BY colour DESC, game_id) AS last_rating,
       last(rating ORDER BY game_id, colour DESC) AS latest_rating,
       latest_rating - last_rating AS drift
FROM valid_appearances
GROUP BY username
HAVING drift <> 0
