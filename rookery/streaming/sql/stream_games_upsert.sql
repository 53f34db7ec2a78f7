-- uses: valid_deliveries
SELECT * EXCLUDE (delivery_id, batch_id, received_at, ended_at), delivery_id
FROM valid_deliveries
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY game_id)
