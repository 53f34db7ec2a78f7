SELECT DISTINCT game_id, winner, opening_fullname,
       regexp_replace(split_part(opening_fullname, ':', 1), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
           AS opening_family
FROM games_raw
WHERE opening_fullname IS NOT NULL
