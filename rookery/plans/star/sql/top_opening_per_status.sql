-- uses: valid_games
SELECT victory_status, opening_code, count(*) AS cnt
FROM valid_games
GROUP BY victory_status, opening_code
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY victory_status)
