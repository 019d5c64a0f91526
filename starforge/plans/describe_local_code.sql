WITH f AS (
  SELECT local_code AS value, COUNT(*) AS n FROM airport_codes WHERE local_code IS NOT NULL GROUP BY 1
)
SELECT (SELECT SUM(n) FROM f)::BIGINT AS count, (SELECT COUNT(*) FROM f) AS unique,
       (SELECT value FROM f ORDER BY n DESC, value LIMIT 1) AS top,
       (SELECT n FROM f ORDER BY n DESC, value LIMIT 1) AS freq
