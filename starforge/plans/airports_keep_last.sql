SELECT ident, type, name, elevation_ft, continent, iso_country, iso_region, municipality,
       gps_code, iata_code, local_code, coordinates
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY type, name, iso_region
    ORDER BY ident DESC, elevation_ft DESC NULLS LAST, continent DESC NULLS LAST,
             iso_country DESC NULLS LAST, municipality DESC NULLS LAST,
             gps_code DESC NULLS LAST, iata_code DESC NULLS LAST,
             local_code DESC NULLS LAST, coordinates DESC NULLS LAST) AS rn
  FROM airport_codes
) WHERE rn = 1
