-- uses: distinct_games
WITH openings AS (
    SELECT winner, regexp_extract_all(moves, '[^ ]+')[1:opening_moves] AS played
    FROM distinct_games
    WHERE winner IN ('White', 'Black', 'Draw') AND opening_moves >= 1
),
steps AS (
    SELECT winner, played, generate_subscripts(played, 1) AS depth FROM openings
)
SELECT array_to_string(played[1:depth], ' ') AS line,
       CASE WHEN depth > 1 THEN array_to_string(played[1:depth - 1], ' ') END AS parent_line,
       depth,
       count(*) AS games,
       count(*) FILTER (winner = 'White') AS white_wins,
       count(*) FILTER (winner = 'Black') AS black_wins,
       count(*) FILTER (winner = 'Draw') AS draws
FROM steps
GROUP BY ALL
