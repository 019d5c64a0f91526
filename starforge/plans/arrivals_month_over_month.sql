-- uses: arrivals_fact
WITH c AS (
  SELECT us_state_code, report_year, report_month, COUNT(*) AS arrivals,
         report_year * 12 + report_month - 1 AS m
  FROM arrivals_fact GROUP BY 1, 2, 3
), months AS (SELECT DISTINCT m FROM c)
SELECT c.us_state_code, c.report_year, c.report_month, c.arrivals,
       CASE WHEN pm.m IS NULL THEN NULL ELSE COALESCE(p.arrivals, 0) END AS prev_arrivals,
       CASE WHEN pm.m IS NULL OR COALESCE(p.arrivals, 0) = 0 THEN NULL
            ELSE (c.arrivals - p.arrivals) * 100.0 / p.arrivals END AS change_pct
FROM c
LEFT JOIN c p ON p.us_state_code IS NOT DISTINCT FROM c.us_state_code AND p.m = c.m - 1
LEFT JOIN months pm ON pm.m = c.m - 1
