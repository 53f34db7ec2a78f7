-- uses: distinct_games
WITH observed AS (
    SELECT CASE WHEN white_rating <= 1400 THEN 'low' WHEN white_rating <= 1800 THEN 'medium' ELSE 'high' END
               AS rating_group,
           count(*) FILTER (winner = 'White') AS white_wins,
           count(*) FILTER (winner = 'Black') AS black_wins,
           count(*) FILTER (winner = 'Draw') AS draws,
           count(*) / sum(count(*)) OVER () AS share
    FROM distinct_games
    WHERE white_rating BETWEEN 1 AND 3000 AND winner IN ('White', 'Black', 'Draw')
    GROUP BY rating_group
)
SELECT * EXCLUDE (share),
       share * sum(white_wins) OVER () AS expected_white,
       share * sum(black_wins) OVER () AS expected_black,
       share * sum(draws) OVER () AS expected_draws
FROM observed
