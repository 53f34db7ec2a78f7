-- uses: distinct_games
SELECT floor(white_rating / 200)::BIGINT * 200 AS band_start, count(*) AS games,
       avg(turns) AS mean, stddev_samp(turns) AS std,
       quantile_cont(turns, 0.25) AS q1, quantile_cont(turns, 0.5) AS median, quantile_cont(turns, 0.75) AS q3
FROM distinct_games
WHERE rated AND white_rating IS NOT NULL AND turns IS NOT NULL
GROUP BY band_start
