-- uses: clean_airports
WITH c AS (
  SELECT COUNT(*) AS n,
    COUNT(*) FILTER (WHERE iso_country = 'US') AS c1,
    COUNT(*) FILTER (WHERE iso_country = 'US' AND local_code IS NOT NULL AND name IS NOT NULL
                     AND iso_region IS NOT NULL AND length(local_code) <= 5) AS c2,
    COUNT(DISTINCT local_code) FILTER (WHERE iso_country = 'US' AND local_code IS NOT NULL
                     AND name IS NOT NULL AND iso_region IS NOT NULL
                     AND length(local_code) <= 5) AS c3,
    (SELECT COUNT(*) FROM clean_airports) AS c4
  FROM airport_codes
)
SELECT 1 AS step, 'us_only' AS rule, c1 AS rows_left, (n - c1) * 100.0 / n AS pct_removed FROM c
UNION ALL SELECT 2, 'required', c2, (c1 - c2) * 100.0 / n FROM c
UNION ALL SELECT 3, 'one_per_code', c3, (c2 - c3) * 100.0 / n FROM c
UNION ALL SELECT 4, 'valid_state', c4, (c3 - c4) * 100.0 / n FROM c
