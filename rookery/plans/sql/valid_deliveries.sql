SELECT *
FROM game_feed
WHERE winner IN ('White', 'Black', 'Draw')
  AND turns >= 1
  AND rated IN (0, 1)
  AND COLUMNS(* EXCLUDE (ended_at)) IS NOT NULL
