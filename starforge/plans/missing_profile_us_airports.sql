WITH s AS (
  SELECT iso_country AS segment, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE ident IS NULL) AS ident,
    COUNT(*) FILTER (WHERE type IS NULL) AS type,
    COUNT(*) FILTER (WHERE name IS NULL) AS name,
    COUNT(*) FILTER (WHERE elevation_ft IS NULL) AS elevation_ft,
    COUNT(*) FILTER (WHERE continent IS NULL) AS continent,
    COUNT(*) FILTER (WHERE iso_region IS NULL) AS iso_region,
    COUNT(*) FILTER (WHERE municipality IS NULL) AS municipality,
    COUNT(*) FILTER (WHERE gps_code IS NULL) AS gps_code,
    COUNT(*) FILTER (WHERE iata_code IS NULL) AS iata_code,
    COUNT(*) FILTER (WHERE local_code IS NULL) AS local_code,
    COUNT(*) FILTER (WHERE coordinates IS NULL) AS coordinates
  FROM airport_codes GROUP BY 1
), u AS (
  UNPIVOT s ON COLUMNS(* EXCLUDE (segment, n)) INTO NAME column_name VALUE missing
)
SELECT segment, column_name, CAST(round_even(missing * 100.0 / n, 0) AS INTEGER) AS missing_pct
FROM u WHERE round_even(missing * 100.0 / n, 0) > 0
