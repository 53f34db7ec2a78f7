-- uses: valid_appearances
SELECT username, last(rating ORDER BY colour = 'Black', game_id) AS last_rating, count(*) AS total_games
FROM valid_appearances
GROUP BY username
