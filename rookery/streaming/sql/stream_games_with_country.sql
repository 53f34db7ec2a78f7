-- uses: standardized_registry
SELECT delivery_id, game_id, white_id, winner,
       (SELECT min(country) FROM standardized_registry WHERE username = white_id) AS country,
       EXISTS (SELECT 1 FROM player_registry WHERE username = white_id) AS registered
FROM game_feed
