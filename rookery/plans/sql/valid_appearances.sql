-- uses: valid_games
SELECT *, 'White' AS colour, white_id AS username, white_rating AS rating, black_id AS opponent FROM valid_games
UNION ALL
SELECT *, 'Black', black_id, black_rating, white_id FROM valid_games
