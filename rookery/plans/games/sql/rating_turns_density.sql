-- uses: distinct_games
WITH points AS (
    SELECT white_rating::DOUBLE AS rating, turns::DOUBLE AS turns
    FROM distinct_games
    WHERE rated AND white_rating IS NOT NULL AND turns IS NOT NULL
),
coordinates AS (
    SELECT DISTINCT axis, value FROM points UNPIVOT (value FOR axis IN (rating, turns))
),
extents AS (
    SELECT axis, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS lo, max(value) + margin AS hi,
           unnest(range(50)) AS bin
    FROM coordinates
    GROUP BY axis
),
placed AS (
    SELECT axis, value, max(bin) AS bin, max(lo + bin * ((hi - lo) / 50)) AS start
    FROM coordinates JOIN extents USING (axis)
    WHERE lo + bin * ((hi - lo) / 50) <= value
    GROUP BY axis, value
)
SELECT x.bin AS rating_bin, y.bin AS turns_bin, x.start AS rating_start, y.start AS turns_start, count(*) AS games
FROM points
JOIN placed x ON x.axis = 'rating' AND x.value = rating
JOIN placed y ON y.axis = 'turns' AND y.value = turns
GROUP BY ALL
