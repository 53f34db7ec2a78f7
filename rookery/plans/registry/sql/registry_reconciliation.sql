-- uses: distinct_games
WITH mentions AS (
    SELECT white_id AS username, 'white' AS origin, NULL AS claim FROM distinct_games
    UNION ALL
    SELECT black_id, 'black', NULL FROM distinct_games
    UNION ALL
    SELECT username, 'registry', total_games_registry FROM player_registry
)
SELECT username,
       CASE WHEN bool_and(origin = 'registry') THEN 'registry_only'
            WHEN bool_or(origin = 'registry') THEN 'both' ELSE 'games_only' END AS presence,
       count(*) FILTER (origin = 'white') AS white_games,
       count(*) FILTER (origin = 'black') AS black_games,
       max(claim) AS claimed_games,
       coalesce(claimed_games, 0) - white_games - black_games AS missing_games
FROM mentions
WHERE username IS NOT NULL
GROUP BY username
