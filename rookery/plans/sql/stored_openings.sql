-- uses: valid_games
SELECT opening_code, opening_shortname, opening_fullname
FROM valid_games
QUALIFY row_number() OVER (PARTITION BY opening_code ORDER BY game_id) = 1
