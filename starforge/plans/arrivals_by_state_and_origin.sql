-- uses: arrivals_fact
SELECT us_state_code, residence_country_code, COUNT(*) AS arrivals,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY us_state_code) AS share_pct
FROM arrivals_fact GROUP BY us_state_code, residence_country_code
