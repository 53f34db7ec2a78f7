-- uses: valid_appearances
SELECT username, max(rating_registry) AS last_rating, 0::BIGINT AS total_games
FROM player_registry ANTI JOIN valid_appearances USING (username)
GROUP BY username
HAVING last_rating IS NOT NULL
