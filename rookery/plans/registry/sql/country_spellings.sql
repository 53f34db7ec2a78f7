-- uses: standardized_registry
SELECT raw_country, country, raw_country IS DISTINCT FROM country AS is_alias, count(*) AS row_count
FROM standardized_registry
GROUP BY raw_country, country
