-- uses: valid_games
SELECT count(*) AS total_games, count(*) FILTER (rated) AS rated_games FROM valid_games
