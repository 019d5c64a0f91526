-- uses: arrivals_fact
WITH counts AS (
  SELECT us_airport_code, COUNT(*) AS arrivals FROM arrivals_fact GROUP BY 1
), temps AS (
  SELECT upper(trim(city)) AS city, AVG(average_temperature) AS avg_temp_cels
  FROM city_temperatures
  WHERE country = 'United Statia' AND average_temperature IS NOT NULL
  GROUP BY 1
), ports AS (
  SELECT code, upper(trim(split_part(port, ',', 1))) AS city FROM port_codes
)
SELECT c.us_airport_code, c.arrivals, t.avg_temp_cels
FROM counts c JOIN ports p ON c.us_airport_code = p.code JOIN temps t ON p.city = t.city
