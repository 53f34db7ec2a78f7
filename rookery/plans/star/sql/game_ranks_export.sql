-- uses: stored_games
SELECT white_id, game_id, turns, 1 + count(*) OVER longer AS turn_rank
FROM stored_games
WINDOW longer AS (PARTITION BY white_id ORDER BY turns RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
