-- uses: stored_games, stored_openings, valid_deliveries
WITH winning AS (
    SELECT * EXCLUDE (delivery_id, batch_id, received_at, ended_at)
    FROM valid_deliveries SEMI JOIN stored_openings USING (opening_code)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY delivery_id DESC) = 1
),
games AS (
    SELECT false AS is_new, * FROM stored_games
    UNION ALL
    SELECT true, * FROM stored_games ANTI JOIN winning USING (game_id)
    UNION ALL
    SELECT true, * FROM winning
),
seats AS (
    SELECT is_new, white_id AS username, white_rating AS rating, 0 AS side, game_id FROM games
    UNION ALL
    SELECT is_new, black_id, black_rating, 1, game_id FROM games
),
outputs AS (
    SELECT 'players' AS output_name, is_new, username AS id, last(rating ORDER BY side, game_id) AS figure,
           count(*)::VARCHAR AS rest
    FROM seats GROUP BY is_new, username
    UNION ALL
    SELECT 'games', is_new, game_id::VARCHAR, white_rating,
           (white_id, black_id, winner, victory_status, turns, time_increment, rated, opening_code, black_rating)::VARCHAR
    FROM games
    UNION ALL
    SELECT 'game_ranks', is_new, game_id::VARCHAR, rank() OVER (PARTITION BY is_new, white_id ORDER BY turns DESC),
           (white_id, turns)::VARCHAR
    FROM games
    UNION ALL
    SELECT 'features', is_new, game_id::VARCHAR, count(*) OVER (PARTITION BY is_new, white_id),
           (white_rating - black_rating, turns, rated, opening_shortname, winner)::VARCHAR
    FROM games JOIN stored_openings USING (opening_code)
),
compared AS (
    SELECT output_name, max(figure) FILTER (is_new) AS figure, bool_and(is_new) AS inserted,
           count(DISTINCT (outputs.figure, rest)) > 1 AS updated, NOT bool_or(is_new) AS deleted
    FROM outputs
    GROUP BY output_name, id
)
SELECT output_name, count(figure) AS row_count, coalesce(sum(figure), 0)::BIGINT AS control_total,
       count(*) FILTER (inserted) AS inserted, count(*) FILTER (updated) AS updated, count(*) FILTER (deleted) AS deleted
FROM unnest(['players', 'games', 'game_ranks', 'features']) names(output_name)
LEFT JOIN compared USING (output_name)
GROUP BY output_name
