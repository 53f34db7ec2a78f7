SELECT count(*) AS white_players,
       count(*) FILTER (white_id NOT IN (SELECT username FROM player_registry)) AS unregistered,
       count(*) FILTER (white_id NOT IN (SELECT username FROM player_registry WHERE country IS NOT NULL)) AS no_country
FROM (SELECT DISTINCT white_id FROM games_raw WHERE white_id IS NOT NULL)
