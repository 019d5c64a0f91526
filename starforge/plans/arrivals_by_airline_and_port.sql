-- uses: arrivals_fact
SELECT us_airport_code, airline_code, COUNT(*) AS arrivals,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY us_airport_code) AS share_pct
FROM arrivals_fact WHERE airline_code IS NOT NULL GROUP BY 1, 2
