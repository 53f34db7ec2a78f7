-- uses: valid_deliveries
WITH current_games AS (
    SELECT * FROM valid_deliveries QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY game_id)
)
SELECT make_timestamp(epoch_us(ended_at))::DATE AS game_day, count(*) AS games,
       count(*) FILTER (winner = 'White') AS white_wins, count(*) FILTER (winner = 'Black') AS black_wins,
       count(*) FILTER (winner = 'Draw') AS draws, avg(turns) AS avg_turns
FROM current_games
WHERE ended_at IS NOT NULL
GROUP BY game_day
