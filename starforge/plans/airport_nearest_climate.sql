-- uses: clean_airports
WITH measured AS (
  SELECT city, country, latitude, longitude, avg(average_temperature) AS avg_temp_cels,
         radians(CAST(left(latitude, -1) AS DOUBLE) * CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END) AS lat,
         radians(CAST(left(longitude, -1) AS DOUBLE) * CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END) AS lon
  FROM city_temperatures WHERE average_temperature IS NOT NULL
  GROUP BY city, country, latitude, longitude
), located AS (
  SELECT local_code, radians(TRY_CAST(split_part(coordinates, ',', 2) AS DOUBLE)) AS lat,
         radians(TRY_CAST(split_part(coordinates, ',', 1) AS DOUBLE)) AS lon
  FROM clean_airports
), pairs AS (
  SELECT local_code, city, country, avg_temp_cels,
         2 * 6371 * asin(sqrt(pow(sin((a.lat - m.lat) / 2), 2) + cos(a.lat) * cos(m.lat) * pow(sin((a.lon - m.lon) / 2), 2))) AS distance_km
  FROM located a LEFT JOIN measured m ON a.lat IS NOT NULL AND a.lon IS NOT NULL
)
SELECT local_code, city, country, distance_km, avg_temp_cels FROM pairs
QUALIFY row_number() OVER (PARTITION BY local_code ORDER BY round(distance_km, 9), city, country, avg_temp_cels) = 1
