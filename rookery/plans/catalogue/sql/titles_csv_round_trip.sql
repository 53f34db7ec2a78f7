SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            THEN COLUMNS(*) END
FROM titles
