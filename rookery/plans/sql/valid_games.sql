SELECT DISTINCT * EXCLUDE (moves, opening_moves, opening_response, opening_variation)
FROM games_raw
WHERE winner IN ('White', 'Black', 'Draw')
  AND turns >= 1
  AND COLUMNS(* EXCLUDE (moves, opening_moves, opening_response, opening_variation)) IS NOT NULL
