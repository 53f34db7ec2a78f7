WITH dated AS (
    SELECT try_cast(year[:3] AS BIGINT) * 10 AS decade, try_cast(year[6:] AS BIGINT) AS month, mean
    FROM temp_monthly
    WHERE source = 'GISTEMP' AND regexp_full_match(year, '\d{4}-(0[1-9]|1[012])') AND isfinite(mean)
),
grid AS (
    SELECT decade, unnest(range(1, 13)) AS month FROM dated WHERE decade >= 1950 GROUP BY decade
)
SELECT decade, month, strftime(make_date(2000, month, 1), '%b') AS month_label,
       count(mean) AS readings, avg(mean) AS avg_anomaly
FROM grid LEFT JOIN dated USING (decade, month)
GROUP BY decade, month
