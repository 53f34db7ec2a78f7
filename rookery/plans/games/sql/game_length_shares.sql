-- uses: distinct_games
SELECT CASE WHEN turns < 20 THEN 'Short' WHEN turns <= 40 THEN 'Medium' ELSE 'Long' END AS game_length,
       count(*) AS games,
       (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS share_pct,
       count(*) FILTER (turns < 5) AS suspicious_games
FROM distinct_games
GROUP BY game_length
