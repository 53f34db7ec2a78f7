-- uses: valid_appearances
WITH victors AS (
    SELECT username AS player, count(*) FILTER (colour = 'Black') AS black_wins,
           count(*) FILTER (colour = 'White') AS white_wins
    FROM valid_appearances
    WHERE winner = colour
    GROUP BY username
)
SELECT row_number() OVER (ORDER BY black_wins DESC, player) AS place, *
FROM victors
WHERE black_wins > white_wins
QUALIFY place <= 10
