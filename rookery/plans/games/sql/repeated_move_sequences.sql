-- uses: distinct_games
SELECT min(game_id) AS first_game_id, max(game_id) AS last_game_id, count(*) AS games, moves
FROM distinct_games
WHERE moves IS NOT NULL
GROUP BY moves
HAVING count(*) > 1
