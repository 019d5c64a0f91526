WITH kept AS (
  SELECT * FROM airport_codes
  WHERE iso_country = 'US' AND local_code IS NOT NULL AND name IS NOT NULL
    AND iso_region IS NOT NULL AND length(local_code) <= 5
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY local_code
    ORDER BY ident ASC NULLS FIRST, type ASC NULLS FIRST, name ASC NULLS FIRST,
             elevation_ft ASC NULLS FIRST, continent ASC NULLS FIRST,
             iso_country ASC NULLS FIRST, iso_region ASC NULLS FIRST,
             municipality ASC NULLS FIRST, gps_code ASC NULLS FIRST,
             iata_code ASC NULLS FIRST, coordinates ASC NULLS FIRST) AS rn
  FROM kept
)
SELECT local_code, type, name, CAST(elevation_ft AS FLOAT) AS elevation_ft,
       upper(substring(iso_region, 4, 2)) AS us_state_code, municipality, coordinates
FROM ranked
WHERE rn = 1 AND upper(substring(iso_region, 4, 2)) IN (SELECT code FROM state_codes)
