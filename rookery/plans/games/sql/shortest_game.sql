SELECT * FROM games_raw WHERE turns IS NOT NULL ORDER BY turns, game_id LIMIT 1
