-- uses: family_games
SELECT winner, opening_family, count(*) AS games
FROM family_games
WHERE winner IN ('White', 'Black')
GROUP BY winner, opening_family
QUALIFY row_number() OVER (PARTITION BY winner ORDER BY games DESC, opening_family) = 1
