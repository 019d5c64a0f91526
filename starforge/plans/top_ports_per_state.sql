-- uses: arrivals_fact
SELECT * FROM (
  SELECT us_state_code, us_airport_code, COUNT(*) AS arrivals,
         CAST(rank() OVER (PARTITION BY us_state_code ORDER BY COUNT(*) DESC) AS INTEGER) AS rank
  FROM arrivals_fact WHERE us_state_code IS NOT NULL
  GROUP BY us_state_code, us_airport_code
) WHERE rank <= 5
