-- uses: label_dictionaries
WITH v AS (SELECT * FROM label_dictionaries WHERE status = 'valid'),
pairs AS (
  SELECT 'country_codes' AS dictionary, l.code AS lc, l.label, d.code AS dc, d.name
  FROM (SELECT * FROM v WHERE format = 'i94cntyl') l
  FULL OUTER JOIN (SELECT CAST(code AS VARCHAR) AS code, name FROM country_codes) d ON l.code = d.code
  UNION ALL
  SELECT 'port_codes', l.code, l.label, d.code, d.port
  FROM (SELECT * FROM v WHERE format = 'i94prtl') l
  FULL OUTER JOIN (SELECT code, port FROM port_codes) d ON l.code = d.code
  UNION ALL
  SELECT 'arrival_modes', l.code, l.label, d.code, d.name
  FROM (SELECT * FROM v WHERE format = 'i94model') l
  FULL OUTER JOIN (SELECT CAST(id AS VARCHAR) AS code, name FROM arrival_modes) d ON l.code = d.code
  UNION ALL
  SELECT 'state_codes', l.code, l.label, d.code, d.state
  FROM (SELECT * FROM v WHERE format = 'i94addrl') l
  FULL OUTER JOIN (SELECT code, state FROM state_codes) d ON l.code = d.code
)
SELECT dictionary, COALESCE(lc, dc) AS code,
  CASE WHEN dc IS NULL THEN 'only_label' WHEN lc IS NULL THEN 'only_dictionary' ELSE 'renamed' END AS kind,
  label, name
FROM pairs
WHERE dc IS NULL OR lc IS NULL OR label IS DISTINCT FROM name
