WITH means AS (
    SELECT try_cast(year[:4] AS BIGINT) AS year_number, try_cast(year[6:] AS BIGINT) AS month,
           count(*) AS n, avg(mean) AS anomaly
    FROM temp_monthly
    WHERE source = 'GISTEMP' AND regexp_full_match(year, '\d{4}-(0[1-9]|1[012])') AND isfinite(mean)
    GROUP BY year
)
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_label, count(*) AS years,
       sum(n)::BIGINT AS readings,
       CASE WHEN years > 1 THEN 10 * regr_slope(anomaly, year_number) END AS warming_per_decade
FROM means
WHERE year_number >= 1950
GROUP BY month
