-- uses: stored_games, valid_appearances, valid_deliveries
WITH winning AS (
    SELECT * EXCLUDE (delivery_id, batch_id, received_at, ended_at)
    FROM valid_deliveries
    WHERE white_id IN (SELECT username FROM valid_appearances)
      AND black_id IN (SELECT username FROM valid_appearances)
      AND opening_code IN (SELECT opening_code FROM stored_games)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY delivery_id DESC) = 1
),
changed AS (
    SELECT * FROM winning EXCEPT SELECT * FROM stored_games
)
SELECT *, if(game_id IN (SELECT game_id FROM stored_games), 'updated', 'inserted') AS change FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored_games ANTI JOIN changed USING (game_id)
