SELECT city, AVG(average_temperature) AS avg_temp_cels, COUNT(*) AS readings
FROM city_temperatures WHERE average_temperature IS NOT NULL GROUP BY city
