-- uses: arrivals_fact
SELECT us_airport_code, arrival_date, COUNT(*) AS arrivals
FROM arrivals_fact GROUP BY us_airport_code, arrival_date
