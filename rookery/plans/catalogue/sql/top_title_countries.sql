SELECT row_number() OVER (ORDER BY count(*) DESC, country) AS place, country, count(*) AS title_count
FROM (SELECT unnest(string_split(country, ', ')) AS country FROM titles)
GROUP BY country
QUALIFY place <= 10
