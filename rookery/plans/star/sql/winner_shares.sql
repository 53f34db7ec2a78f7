-- uses: valid_games
SELECT winner, count(*) AS games, (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS win_rate_pct
FROM valid_games
GROUP BY winner
