-- uses: csv_fields
WITH header AS (
    SELECT generate_subscripts(names, 1) AS field_no, unnest(names) AS column_name
    FROM (SELECT ['game_id', 'rated', 'turns', 'victory_status', 'winner', 'time_increment', 'white_id', 'white_rating',
                  'black_id', 'black_rating', 'moves', 'opening_code', 'opening_moves', 'opening_fullname',
                  'opening_shortname', 'opening_response', 'opening_variation'] AS names)
)
SELECT field_no, column_name,
       count(*) FILTER (kind = 'null') AS null_values,
       count(*) FILTER (kind = 'boolean') AS boolean_values,
       count(*) FILTER (kind = 'whole') AS whole_values,
       count(*) FILTER (kind = 'decimal') AS decimal_values,
       count(*) FILTER (kind = 'text') AS text_values,
       CASE WHEN count(kind) = null_values THEN 'double'
            WHEN bool_and(kind IN ('null', 'boolean')) THEN 'boolean'
            WHEN bool_and(kind IN ('null', 'whole')) THEN 'bigint'
            WHEN bool_and(kind IN ('null', 'whole', 'decimal')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM header LEFT JOIN csv_fields USING (field_no)
GROUP BY field_no, column_name
