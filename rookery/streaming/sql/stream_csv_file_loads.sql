-- uses: csv_games
SELECT file_name, count(*) AS total_lines, count(*) FILTER (line_no = 1 OR line = '') AS skipped,
       total_lines - skipped - count(g.line_id) AS malformed, count(g.line_id) AS loaded,
       coalesce(sum(turns), 0)::BIGINT AS loaded_turns
FROM games_csv LEFT JOIN csv_games g USING (line_id)
GROUP BY file_name
