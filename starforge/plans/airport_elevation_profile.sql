-- uses: clean_airports
SELECT us_state_code, type, COUNT(*) AS airports, COUNT(elevation_ft) AS with_elevation,
       MIN(elevation_ft) AS min_elevation_ft, MAX(elevation_ft) AS max_elevation_ft,
       AVG(elevation_ft) AS mean_elevation_ft
FROM clean_airports GROUP BY 1, 2
