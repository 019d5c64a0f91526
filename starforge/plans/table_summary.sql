WITH counts AS (
  SELECT 'arrival_records' AS t, COUNT(*) AS n FROM arrival_records
  UNION ALL SELECT 'city_demographics', COUNT(*) FROM city_demographics
  UNION ALL SELECT 'airport_codes', COUNT(*) FROM airport_codes
  UNION ALL SELECT 'country_temperatures', COUNT(*) FROM country_temperatures
  UNION ALL SELECT 'city_temperatures', COUNT(*) FROM city_temperatures
  UNION ALL SELECT 'code_labels', COUNT(*) FROM code_labels
  UNION ALL SELECT 'port_codes', COUNT(*) FROM port_codes
  UNION ALL SELECT 'country_codes', COUNT(*) FROM country_codes
  UNION ALL SELECT 'state_codes', COUNT(*) FROM state_codes
  UNION ALL SELECT 'visa_modes', COUNT(*) FROM visa_modes
  UNION ALL SELECT 'visa_types', COUNT(*) FROM visa_types
  UNION ALL SELECT 'arrival_modes', COUNT(*) FROM arrival_modes
), cols AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
    CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                   WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date'
                   WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN (SELECT t FROM counts)
)
SELECT c.table_name, c.position, c.column_name, c.data_type, k.n AS row_count,
       CAST(COUNT(*) OVER (PARTITION BY c.table_name) AS INTEGER) AS column_count
FROM cols c JOIN counts k ON c.table_name = k.t
