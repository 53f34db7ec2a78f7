-- uses: valid_appearances
SELECT count(DISTINCT username) AS players, players - count(DISTINCT white_id) AS never_played_white
FROM valid_appearances
