-- uses: stored_games
SELECT * FROM stored_games WHERE white_id = 'ladder_bot'
