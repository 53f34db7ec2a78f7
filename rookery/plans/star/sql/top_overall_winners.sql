-- uses: valid_appearances
SELECT row_number() OVER (ORDER BY count(*) DESC, username) AS place, username AS player, count(*) AS total_wins
FROM valid_appearances
WHERE winner = colour
GROUP BY username
QUALIFY place <= 5
