-- uses: arrivals_fact
WITH d AS (
  SELECT us_airport_code, arrival_date, COUNT(*) AS arrivals
  FROM arrivals_fact GROUP BY 1, 2
)
SELECT us_airport_code, arrival_date, arrivals,
       SUM(arrivals) OVER (PARTITION BY us_airport_code ORDER BY arrival_date
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS arrivals_7d
FROM d
