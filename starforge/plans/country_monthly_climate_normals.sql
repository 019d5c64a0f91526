SELECT country, CAST(month(dt) AS INTEGER) AS month, AVG(average_temperature) AS normal,
       COUNT(*) AS readings
FROM country_temperatures WHERE average_temperature IS NOT NULL GROUP BY 1, 2
