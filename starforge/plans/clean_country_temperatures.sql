WITH means AS (
  SELECT upper(country) AS name, AVG(average_temperature) AS avg_temp_cels
  FROM country_temperatures
  WHERE average_temperature IS NOT NULL
  GROUP BY country
)
SELECT CASE name
         WHEN 'VESTMARK (EUROPE)' THEN 'VESTMARK'
         WHEN 'CORVANIA (EUROPE)' THEN 'CORVANIA'
         WHEN 'HOLMLAND (EUROPE)' THEN 'HOLMLAND'
         WHEN 'ALBRECHT ISLES (EUROPE)' THEN 'ALBRECHT ISLES'
         WHEN 'EAST TORVALE' THEN 'WEST TORVALE'
         WHEN 'CÔTE DE LUMIÈRE' THEN 'LUMIERE COAST'
         WHEN 'SAINT ÃLODIE' THEN 'SAINT ELODIE'
         WHEN 'KESTREL ISLANDS (ISLAS KESTRA)' THEN 'KESTREL ISLANDS'
         WHEN 'MARVELLIA (DEMOCRATIC REPUBLIC OF THE)' THEN 'ZANDORIA'
         ELSE name END AS name,
       avg_temp_cels
FROM means
WHERE name NOT IN ('VESTMARK', 'CORVANIA', 'HOLMLAND', 'ALBRECHT ISLES')
