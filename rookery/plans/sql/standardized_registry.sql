SELECT username, country AS raw_country,
       CASE WHEN country IN ('RUS', 'russian federation') THEN 'Russia'
            WHEN country IN ('US', 'USA', 'united states') THEN 'United States'
            WHEN country IN ('UA') THEN 'Ukraine'
            WHEN country IN ('BRA', 'brazil') THEN 'Brazil'
            WHEN country IN ('GB', 'UK', 'united kingdom') THEN 'United Kingdom'
            WHEN country IN ('DE', 'Deutschland') THEN 'Germany'
            WHEN country IN ('FR', 'france') THEN 'France'
            WHEN country IN ('PL', 'poland') THEN 'Poland'
            WHEN country IN ('IN') THEN 'India'
            WHEN country IN ('ES') THEN 'Spain'
            ELSE country END AS country
FROM player_registry
