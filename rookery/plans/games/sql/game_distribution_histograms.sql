-- uses: game_measures
WITH extents AS (
    SELECT measure, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS lo, max(value) + margin AS hi,
           avg(value) AS mean, quantile_cont(value, 0.5) AS median, unnest(range(50)) AS bin
    FROM game_measures
    GROUP BY measure
),
bins AS (
    SELECT *, lo + bin * ((hi - lo) / 50) AS bin_start, if(bin = 49, hi, lo + (bin + 1) * ((hi - lo) / 50)) AS bin_end
    FROM extents
)
SELECT b.measure, bin, bin_start, bin_end, count(value) AS games, mean, median
FROM bins b LEFT JOIN game_measures m ON m.measure = b.measure AND value >= bin_start AND (value < bin_end OR bin = 49)
GROUP BY ALL
