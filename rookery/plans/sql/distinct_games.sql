SELECT DISTINCT * FROM games_raw
