-- uses: valid_appearances, standardized_registry
WITH homes AS (
    SELECT username, min(country) AS country FROM standardized_registry GROUP BY username
)
SELECT country, count(DISTINCT username) AS players, count(*) AS appearances,
       count(*) FILTER (winner = colour) AS wins, count(*) FILTER (winner = 'Draw') AS draws,
       100 * wins / appearances AS win_pct, avg(rating) AS avg_rating
FROM valid_appearances LEFT JOIN homes USING (username)
GROUP BY country
