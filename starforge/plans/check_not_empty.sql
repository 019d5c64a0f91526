SELECT 'arrival_records' AS table_name, CAST((SELECT COUNT(*) > 0 FROM arrival_records) AS INTEGER) AS has_rows
UNION ALL SELECT 'city_demographics', CAST((SELECT COUNT(*) > 0 FROM city_demographics) AS INTEGER)
UNION ALL SELECT 'airport_codes', CAST((SELECT COUNT(*) > 0 FROM airport_codes) AS INTEGER)
UNION ALL SELECT 'country_temperatures', CAST((SELECT COUNT(*) > 0 FROM country_temperatures) AS INTEGER)
UNION ALL SELECT 'city_temperatures', CAST((SELECT COUNT(*) > 0 FROM city_temperatures) AS INTEGER)
UNION ALL SELECT 'code_labels', CAST((SELECT COUNT(*) > 0 FROM code_labels) AS INTEGER)
UNION ALL SELECT 'port_codes', CAST((SELECT COUNT(*) > 0 FROM port_codes) AS INTEGER)
UNION ALL SELECT 'country_codes', CAST((SELECT COUNT(*) > 0 FROM country_codes) AS INTEGER)
UNION ALL SELECT 'state_codes', CAST((SELECT COUNT(*) > 0 FROM state_codes) AS INTEGER)
UNION ALL SELECT 'visa_modes', CAST((SELECT COUNT(*) > 0 FROM visa_modes) AS INTEGER)
UNION ALL SELECT 'visa_types', CAST((SELECT COUNT(*) > 0 FROM visa_types) AS INTEGER)
UNION ALL SELECT 'arrival_modes', CAST((SELECT COUNT(*) > 0 FROM arrival_modes) AS INTEGER)
