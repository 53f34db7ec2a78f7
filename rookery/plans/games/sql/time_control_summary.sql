-- uses: distinct_games
SELECT trim(split_part(time_increment, '+', 1))::BIGINT AS time_base,
       trim(split_part(time_increment, '+', 2))::BIGINT AS time_inc,
       count(*) AS games,
       avg(turns) AS avg_turns,
       100 * count(*) FILTER (victory_status = 'Out of Time') / count(*) AS out_of_time_pct,
       100 * count(*) FILTER (winner = 'Draw') / count(*) AS draw_pct
FROM distinct_games
WHERE regexp_full_match(time_increment, ' *\d{1,9} *\+ *\d{1,9} *')
GROUP BY time_base, time_inc
