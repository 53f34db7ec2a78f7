-- uses: stored_games, stored_openings
WITH family_lengths AS (
    SELECT trim(split_part(opening_fullname, ':', 1), ' ') AS opening_family,
           (200 * sum(turns) // count(*) + 1) // 2 / 100 AS avg_turns, count(*) AS total
    FROM stored_games JOIN stored_openings USING (opening_code)
    GROUP BY opening_family
)
SELECT row_number() OVER (ORDER BY avg_turns DESC, opening_family) AS place, *
FROM family_lengths
WHERE total > 50
QUALIFY place <= 3
