-- uses: valid_games
SELECT victory_status, count(*) AS games,
       (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS share_pct,
       (20 * sum(turns) // count(*) + 1) // 2 / 10 AS avg_turns,
       max(turns) AS max_turns
FROM valid_games
GROUP BY victory_status
