-- uses: valid_games
SELECT row_number() OVER (ORDER BY count(*) DESC, opening_code) AS place, opening_code,
       arg_min(opening_fullname, game_id) AS opening_fullname, count(*) AS total, count(*) > 500 AS over_500
FROM valid_games
GROUP BY opening_code
QUALIFY place <= 5
