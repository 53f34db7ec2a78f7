-- uses: valid_games, stored_openings
SELECT opening_code, count(DISTINCT g.opening_fullname) AS name_count, count(*) AS games,
       o.opening_fullname AS kept_name,
       count(*) FILTER (g.opening_fullname <> o.opening_fullname) AS renamed_games
FROM valid_games g JOIN stored_openings o USING (opening_code)
GROUP BY opening_code, o.opening_fullname
HAVING name_count > 1
