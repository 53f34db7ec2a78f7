WITH records AS (
    SELECT game_id, white_id, black_id, winner, victory_status, turns, time_increment, rated::BIGINT AS rated,
           opening_code, white_rating, black_rating
    FROM games_raw
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id, batch_id, received_at, ended_at) FROM game_feed
),
ids AS (
    SELECT game_id, count(*) AS row_count, count(DISTINCT records) AS versions,
           count(DISTINCT [COLUMNS(* EXCLUDE (game_id))]) > 1
    FROM records
    WHERE game_id IS NOT NULL
    GROUP BY game_id
)
SELECT game_id, row_count, versions, row_count - versions AS duplicate_rows,
       CASE WHEN row_count = 1 THEN 'single' WHEN versions = 1 THEN 'copy' ELSE 'conflict' END AS verdict,
       nullif(concat_ws(',', if(white_id, 'white_id', NULL), if(black_id, 'black_id', NULL), if(winner, 'winner', NULL),
                        if(victory_status, 'victory_status', NULL), if(turns, 'turns', NULL),
                        if(time_increment, 'time_increment', NULL), if(rated, 'rated', NULL),
                        if(opening_code, 'opening_code', NULL), if(white_rating, 'white_rating', NULL),
                        if(black_rating, 'black_rating', NULL)), '') AS differing_columns,
       (versions = 1)::BIGINT AS stored_rows
FROM ids
