WITH years AS (
    SELECT DISTINCT station_id, year, CASE WHEN isfinite(mean) THEN mean END AS anomaly
    FROM temp_annual
    WHERE source = 'GISTEMP'
)
SELECT *,
       avg(anomaly) OVER (PARTITION BY station_id ORDER BY year ROWS 9 PRECEDING) AS rolling_10,
       CASE WHEN anomaly > 0 THEN anomaly END AS above_baseline,
       CASE WHEN anomaly <= 0 THEN anomaly END AS below_baseline,
       anomaly IS NOT NULL
           AND row_number() OVER (PARTITION BY station_id ORDER BY anomaly DESC NULLS LAST, year) = 1 AS is_hottest
FROM years
