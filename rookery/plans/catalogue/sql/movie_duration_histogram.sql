WITH films AS (
    SELECT regexp_extract(duration, '\d+')::DOUBLE AS minutes
    FROM titles
    WHERE type = 'Movie' AND regexp_matches(duration, '\d')
),
extents AS (
    SELECT if(min(minutes) = max(minutes), 0.5, 0) AS margin, min(minutes) - margin AS lo, max(minutes) + margin AS hi,
           unnest(range(40)) AS bin
    FROM films
    HAVING count(*) > 0
),
bins AS (
    SELECT bin, lo + bin * ((hi - lo) / 40) AS bin_start, if(bin = 39, hi, lo + (bin + 1) * ((hi - lo) / 40)) AS bin_end
    FROM extents
)
SELECT bin, bin_start, bin_end, count(minutes) AS movies
FROM bins LEFT JOIN films ON minutes >= bin_start AND (minutes < bin_end OR bin = 39)
GROUP BY ALL
