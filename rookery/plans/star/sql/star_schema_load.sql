-- uses: stored_games
SELECT * FROM stored_games
