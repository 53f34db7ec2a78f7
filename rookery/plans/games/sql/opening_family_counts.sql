-- uses: family_games
SELECT opening_family, count(*) AS games, count(DISTINCT opening_fullname) AS full_names,
       count(*) OVER () AS family_count
FROM family_games
GROUP BY opening_family
