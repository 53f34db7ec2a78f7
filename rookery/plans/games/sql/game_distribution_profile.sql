-- uses: game_measures
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value, q3 - q1 AS iqr,
       CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END AS skewness
FROM (VALUES ('turns'), ('rating_gap'), ('sqrt_turns'), ('sqrt_rating_gap')) measures(measure)
LEFT JOIN game_measures USING (measure)
GROUP BY measure
