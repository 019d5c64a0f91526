SELECT DISTINCT 'country_codes' AS dictionary, CAST(code AS VARCHAR) AS key FROM country_codes
UNION ALL SELECT DISTINCT 'state_codes', code FROM state_codes
UNION ALL SELECT DISTINCT 'port_codes', code FROM port_codes
UNION ALL SELECT DISTINCT 'arrival_modes', CAST(id AS VARCHAR) FROM arrival_modes
UNION ALL SELECT DISTINCT 'visa_modes', CAST(id AS VARCHAR) FROM visa_modes
UNION ALL SELECT DISTINCT 'visa_types', code FROM visa_types
