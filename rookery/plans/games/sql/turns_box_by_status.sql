-- uses: distinct_games
WITH lengths AS (
    SELECT victory_status, turns::DOUBLE AS turns
    FROM distinct_games
    WHERE victory_status IS NOT NULL AND turns IS NOT NULL
),
boxes AS (
    SELECT victory_status, quantile_cont(turns, 0.25) AS q1, quantile_cont(turns, 0.5) AS median,
           quantile_cont(turns, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM lengths
    GROUP BY victory_status
)
SELECT victory_status, count(*) AS games, q1, median, q3,
       least(q1, min(turns) FILTER (turns >= low_fence)) AS whisker_low,
       greatest(q3, max(turns) FILTER (turns <= high_fence)) AS whisker_high,
       count(*) FILTER (turns < low_fence OR turns > high_fence) AS outliers
FROM lengths JOIN boxes USING (victory_status)
GROUP BY victory_status, q1, median, q3
