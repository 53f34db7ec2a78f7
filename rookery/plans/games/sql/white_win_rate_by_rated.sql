-- uses: distinct_games
SELECT rated, count(*) AS games, count(*) FILTER (winner = 'White') AS white_wins,
       (20000 * white_wins + games) // (2 * games) / 100 AS white_win_pct
FROM distinct_games
WHERE rated IS NOT NULL
GROUP BY rated
