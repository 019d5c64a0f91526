WITH y AS (
  SELECT country, CAST(year(dt) AS INTEGER) AS year, AVG(average_temperature) AS mean
  FROM country_temperatures WHERE average_temperature IS NOT NULL GROUP BY 1, 2
)
SELECT country, COUNT(*) AS years, MIN(year) AS first_year, MAX(year) AS last_year,
       CASE WHEN COUNT(*) < 2 THEN NULL ELSE regr_slope(mean, year) * 10 END AS slope_per_decade
FROM y GROUP BY country
