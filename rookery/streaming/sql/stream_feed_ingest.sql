-- uses: valid_deliveries
SELECT DISTINCT * EXCLUDE (delivery_id, batch_id, received_at, ended_at), ended_at FROM valid_deliveries
