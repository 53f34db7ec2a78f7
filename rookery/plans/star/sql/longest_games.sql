-- uses: valid_games
SELECT row_number() OVER (ORDER BY turns DESC, game_id) AS place, game_id, winner, turns
FROM valid_games
QUALIFY place <= 10
