-- uses: arrivals_fact
WITH t AS (
  SELECT
    CAST(CAST(trunc(i94cit) AS INTEGER) AS VARCHAR) AS b,
    CAST(CAST(trunc(i94res) AS INTEGER) AS VARCHAR) AS r,
    i94addr AS s, CAST(trunc(i94visa) AS SMALLINT) AS vm, visatype AS vt,
    CAST(trunc(i94mode) AS SMALLINT) AS am
  FROM arrival_records
), f AS (
  SELECT
    COALESCE(b IN (SELECT CAST(code AS VARCHAR) FROM country_codes), false) AS f1,
    COALESCE(r IN (SELECT CAST(code AS VARCHAR) FROM country_codes), false) AS f2,
    COALESCE(s IN (SELECT code FROM state_codes), false) AS f3,
    COALESCE(vm IN (SELECT id FROM visa_modes), false) AS f4,
    COALESCE(vt IN (SELECT code FROM visa_types), false) AS f5,
    COALESCE(am IN (SELECT id FROM arrival_modes), false) AS f6
  FROM t
), c AS (
  SELECT COUNT(*) AS n,
    COUNT(*) FILTER (WHERE f1) AS c1,
    COUNT(*) FILTER (WHERE f1 AND f2) AS c2,
    COUNT(*) FILTER (WHERE f1 AND f2 AND f3) AS c3,
    COUNT(*) FILTER (WHERE f1 AND f2 AND f3 AND f4) AS c4,
    COUNT(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5) AS c5,
    COUNT(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6) AS c6
  FROM f
)
SELECT 1 AS step, 'birth_country_code' AS rule, c1 AS rows_left, (n - c1) * 100.0 / n AS pct_removed FROM c
UNION ALL SELECT 2, 'residence_country_code', c2, (c1 - c2) * 100.0 / n FROM c
UNION ALL SELECT 3, 'us_state_code', c3, (c2 - c3) * 100.0 / n FROM c
UNION ALL SELECT 4, 'visa_mode_id', c4, (c3 - c4) * 100.0 / n FROM c
UNION ALL SELECT 5, 'visa_type_code', c5, (c4 - c5) * 100.0 / n FROM c
UNION ALL SELECT 6, 'arrival_type_id', c6, (c5 - c6) * 100.0 / n FROM c
