-- uses: stored_games, stored_openings
SELECT game_id, white_rating - black_rating AS rating_diff, turns, rated, opening_shortname,
       count(*) OVER (PARTITION BY white_id) AS white_experience, winner AS label
FROM stored_games JOIN stored_openings USING (opening_code)
