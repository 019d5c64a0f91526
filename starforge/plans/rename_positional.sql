SELECT code AS country_code, name AS country_name FROM country_codes
