-- uses: stored_games
SELECT white_id, game_id, white_rating, 1 + count(*) OVER higher AS rating_rank
FROM stored_games
WINDOW higher AS (PARTITION BY white_id ORDER BY white_rating RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
