WITH complete AS (
    SELECT line_id, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS fields
    FROM games_csv
    WHERE line_no > 1 AND regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),){17}')
),
written AS (
    SELECT line_id, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS text FROM complete
),
unquoted AS (
    SELECT line_id, field_no, CASE WHEN text[1] = '"' THEN replace(text[2:-2], '""', '"') ELSE text END AS field
    FROM written
)
SELECT *,
       CASE WHEN field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN 'null'
            WHEN lower(field) IN ('true', 'false') THEN 'boolean'
            WHEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'whole'
            WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'decimal'
            ELSE 'text' END AS kind
FROM unquoted
