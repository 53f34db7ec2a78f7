-- uses: valid_appearances, stored_openings
SELECT username, count(*) AS total_games, count(*) FILTER (colour = 'White') AS white_games,
       count(DISTINCT o.opening_shortname) FILTER (colour = 'White') AS opening_names
FROM valid_appearances JOIN stored_openings o USING (opening_code)
GROUP BY username
QUALIFY total_games > avg(count(*)) OVER () AND white_games > 0
