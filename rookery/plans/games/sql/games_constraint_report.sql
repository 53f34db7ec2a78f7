WITH counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (moves, opening_moves, opening_response, opening_variation)))
               AS "not_null_\0",
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM games_raw)) AS unique_rows,
           count(*) - count(DISTINCT game_id) AS primary_key,
           count(*) FILTER (winner NOT IN ('White', 'Black', 'Draw')) AS winner_allowed,
           count(*) FILTER (turns < 1) AS turns_positive,
           count(*) FILTER (NOT regexp_full_match(time_increment, ' *\d{1,9} *\+ *\d{1,9} *')) AS clock_format
    FROM games_raw
)
SELECT rule, violations, violations = 0 AS passed FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(*)))
