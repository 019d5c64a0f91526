-- uses: airport_nearest_climate, arrivals_fact, clean_airports
WITH usual AS (
  -- In these tables a place's name and mean temperature tell it apart.
  SELECT city, country, latitude, longitude, month(dt) AS month, avg(average_temperature) AS t,
         (SELECT avg(average_temperature) FROM city_temperatures x
          WHERE x.city = c.city AND x.country = c.country AND x.latitude = c.latitude AND x.longitude = c.longitude) AS overall
  FROM city_temperatures c WHERE average_temperature IS NOT NULL GROUP BY ALL
), states AS (
  SELECT us_state_code, month, count(*) AS airports, avg(t) AS avg_temp_cels
  FROM airport_nearest_climate n JOIN clean_airports USING (local_code)
  JOIN usual u ON u.city = n.city AND u.country = n.country AND abs(u.overall - n.avg_temp_cels) < 1e-9
  GROUP BY ALL
), arrived AS (
  SELECT us_state_code, month(arrival_date) AS month, count(*) AS arrivals FROM arrivals_fact GROUP BY ALL
)
SELECT us_state_code, CAST(month AS INTEGER) AS month, arrivals, coalesce(airports, 0) AS airports, avg_temp_cels
FROM arrived LEFT JOIN states USING (us_state_code, month)
