-- uses: distinct_games, family_games
SELECT g.*,
       trim(split_part(time_increment, '+', 1))::BIGINT AS time_base,
       trim(split_part(time_increment, '+', 2))::BIGINT AS time_inc,
       white_rating - black_rating AS rating_diff,
       abs(white_rating - black_rating) AS rating_gap,
       f.opening_family,
       coalesce(turns < 5, false) AS is_suspicious,
       CASE WHEN turns < 20 THEN 'Short' WHEN turns <= 40 THEN 'Medium' ELSE 'Long' END AS game_length
FROM distinct_games g LEFT JOIN family_games f USING (game_id)
WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL
  AND regexp_full_match(time_increment, ' *\d{1,9} *\+ *\d{1,9} *')
