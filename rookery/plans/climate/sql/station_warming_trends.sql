SELECT station_id, source, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) > 1 THEN 10 * regr_slope(mean, year) END AS warming_per_decade
FROM (SELECT DISTINCT * FROM temp_annual WHERE year >= 1950 AND isfinite(mean))
GROUP BY station_id, source
