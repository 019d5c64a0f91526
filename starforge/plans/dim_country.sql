-- uses: clean_country_temperatures
SELECT CAST(c.code AS VARCHAR) AS code, c.name, t.avg_temp_cels
FROM country_codes c LEFT JOIN clean_country_temperatures t ON c.name = t.name
