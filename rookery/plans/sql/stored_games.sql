-- uses: valid_games
SELECT game_id, white_id, black_id, winner, victory_status, turns, time_increment,
       rated::BIGINT AS rated, opening_code, white_rating, black_rating
FROM valid_games
