-- uses: arrivals_fact
SELECT residence_country_code, COUNT(*) AS arrivals,
       COUNT(*) FILTER (WHERE departure_date > allowed_stay_date) AS overstays,
       COUNT(*) FILTER (WHERE departure_date > allowed_stay_date) * 100.0 / COUNT(*) AS overstay_pct
FROM arrivals_fact GROUP BY residence_country_code
