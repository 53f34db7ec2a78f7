-- uses: stored_openings
SELECT * FROM stored_openings
