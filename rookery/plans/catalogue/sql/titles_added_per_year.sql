WITH dated AS (
    SELECT type,
           regexp_extract(date_added, '^[\s\v\x85\pZ]*([A-Za-z]+ \d\d?, \d{4})[\s\v\x85\pZ]*$', 1) AS written,
           try_strptime(written, '%B %d, %Y') AS added
    FROM titles
)
SELECT year(added) AS year_added, count(*) FILTER (type = 'Movie') AS movies,
       count(*) FILTER (type = 'TV Show') AS tv_shows, count(*) - movies - tv_shows AS other_types
FROM dated
WHERE year(added) BETWEEN 2013 AND 2021 AND type IS NOT NULL
GROUP BY year_added
