-- uses: valid_deliveries
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       count(*) AS deliveries,
       count(*) FILTER (delivery_id NOT IN (SELECT delivery_id FROM valid_deliveries)) AS invalid,
       count(*) FILTER (turns < 5) AS suspicious,
       count(*) FILTER (received_at > ended_at + INTERVAL 1 HOUR) AS late
FROM game_feed
GROUP BY hour_start
