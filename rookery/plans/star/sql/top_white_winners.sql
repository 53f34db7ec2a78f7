-- uses: valid_games
SELECT row_number() OVER (ORDER BY count(*) DESC, white_id) AS place, white_id, count(*) AS wins
FROM valid_games
WHERE winner = 'White'
GROUP BY white_id
QUALIFY place <= 5
