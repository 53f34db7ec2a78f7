-- uses: csv_games
SELECT * FROM csv_games
