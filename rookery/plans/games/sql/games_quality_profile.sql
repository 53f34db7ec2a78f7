SELECT count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE games_raw)) AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM games_raw)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT moves FROM games_raw)) AS duplicate_moves,
       100 * avg((opening_response IS NULL)::INT) AS response_null_pct,
       100 * avg((opening_variation IS NULL)::INT) AS variation_null_pct,
       min(turns) AS min_turns,
       min(game_id) FILTER (turns = (SELECT min(turns) FROM games_raw)) AS shortest_game_id
FROM games_raw
