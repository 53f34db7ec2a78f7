-- uses: valid_games
WITH codes AS (
    SELECT opening_code, count(*) AS total, count(*) FILTER (winner = 'Draw') AS draws,
           (20000 * draws // total + 1) // 2 / 100 AS draw_rate
    FROM valid_games
    GROUP BY opening_code
)
SELECT row_number() OVER (ORDER BY draw_rate DESC, opening_code) AS place, *
FROM codes
WHERE total > 10
QUALIFY place <= 5
