-- uses: distinct_games
WITH cells AS (
    SELECT victory_status, winner,
           sign(sum(turns)) * ((20 * abs(sum(turns)) + count(*)) // (2 * count(*))) / 10 AS avg_turns
    FROM distinct_games
    WHERE victory_status IS NOT NULL AND winner IS NOT NULL AND turns IS NOT NULL
    GROUP BY victory_status, winner
),
grid AS (
    SELECT victory_status, unnest((SELECT list(DISTINCT winner) FROM cells)) AS winner
    FROM cells
    GROUP BY victory_status
)
SELECT * FROM grid LEFT JOIN cells USING (victory_status, winner)
