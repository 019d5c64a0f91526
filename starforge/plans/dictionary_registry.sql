SELECT DISTINCT 'birth_country_code' AS column_name, CAST(code AS VARCHAR) AS key FROM country_codes
UNION ALL SELECT DISTINCT 'residence_country_code', CAST(code AS VARCHAR) FROM country_codes
UNION ALL SELECT DISTINCT 'us_state_code', code FROM state_codes
UNION ALL SELECT DISTINCT 'us_port', code FROM port_codes
UNION ALL SELECT DISTINCT 'visa_mode_id', CAST(id AS VARCHAR) FROM visa_modes
UNION ALL SELECT DISTINCT 'visa_type_code', code FROM visa_types
UNION ALL SELECT DISTINCT 'arrival_type_id', CAST(id AS VARCHAR) FROM arrival_modes
