-- uses: distinct_games, standardized_registry
SELECT game_id, white_id, white_rating, winner, turns, rated,
       (SELECT min(country) FROM standardized_registry WHERE username = white_id) AS country
FROM distinct_games
