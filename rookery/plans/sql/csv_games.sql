-- uses: csv_fields
WITH well_formed AS (
    SELECT line_id, list(CASE WHEN kind <> 'null' THEN field END ORDER BY field_no) AS f
    FROM csv_fields
    GROUP BY line_id
    HAVING bool_and(CASE WHEN field_no = 2 THEN kind IN ('null', 'boolean')
                         WHEN field_no IN (1, 3, 8, 10, 13) THEN kind IN ('null', 'whole')
                         ELSE true END)
)
SELECT line_id, f[1]::BIGINT AS game_id, lower(f[2]) = 'true' AS rated, f[3]::BIGINT AS turns,
       f[4] AS victory_status, f[5] AS winner, f[6] AS time_increment, f[7] AS white_id,
       f[8]::BIGINT AS white_rating, f[9] AS black_id, f[10]::BIGINT AS black_rating, f[11] AS moves,
       f[12] AS opening_code, f[13]::BIGINT AS opening_moves, f[14] AS opening_fullname,
       f[15] AS opening_shortname, f[16] AS opening_response, f[17] AS opening_variation
FROM well_formed
