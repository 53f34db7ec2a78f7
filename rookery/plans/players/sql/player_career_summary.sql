-- uses: valid_appearances
WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY username, opening_code) AS uses FROM valid_appearances
)
SELECT username, count(*) AS games, count(*) FILTER (winner = colour) AS wins,
       count(*) FILTER (winner = 'Draw') AS draws, games - wins - draws AS losses,
       count(DISTINCT opponent) AS opponents, last(rating ORDER BY game_id, colour DESC) AS latest_rating,
       max(rating) AS peak_rating, first(opening_code ORDER BY uses DESC, opening_code) AS favourite_opening
FROM seats
GROUP BY username
