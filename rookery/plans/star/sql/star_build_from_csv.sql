-- uses: csv_games
WITH kept AS (
    SELECT *
    FROM csv_games
    WHERE winner IN ('White', 'Black', 'Draw') AND turns >= 1
      AND COLUMNS(* EXCLUDE (moves, opening_moves, opening_response, opening_variation)) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY line_id) = 1
),
seats AS (
    SELECT white_id AS username, white_rating AS rating, 0 AS side, game_id FROM kept
    UNION ALL
    SELECT black_id, black_rating, 1, game_id FROM kept
),
figures AS (
    SELECT 'players' AS output_name, last(rating ORDER BY side, game_id) AS figure FROM seats GROUP BY username
    UNION ALL
    SELECT 'openings', length(arg_min(opening_fullname, game_id)) FROM kept GROUP BY opening_code
    UNION ALL
    SELECT 'games', turns FROM kept
    UNION ALL
    SELECT 'game_ranks', rank() OVER (PARTITION BY white_id ORDER BY turns DESC) FROM kept
    UNION ALL
    SELECT 'features', count(*) OVER (PARTITION BY white_id) FROM kept
    UNION ALL
    SELECT 'quarantine', line_no FROM games_csv ANTI JOIN kept USING (line_id) WHERE line_no > 1 AND line <> ''
)
SELECT output_name, count(figure) AS row_count, coalesce(sum(figure), 0)::BIGINT AS control_total
FROM unnest(['players', 'openings', 'games', 'game_ranks', 'features', 'quarantine']) outputs(output_name)
LEFT JOIN figures USING (output_name)
GROUP BY output_name
