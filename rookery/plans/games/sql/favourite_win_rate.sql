-- uses: distinct_games
SELECT count(*) AS non_draw_games,
       count(*) FILTER ((winner, sign(white_rating - black_rating)) IN (('White', 1), ('Black', -1))) AS favourite_wins,
       (2000 * favourite_wins + non_draw_games) // nullif(2 * non_draw_games, 0) / 10 AS favourite_win_pct
FROM distinct_games
WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL AND winner IS DISTINCT FROM 'Draw'
