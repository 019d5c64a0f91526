-- uses: arrivals_fact
SELECT visa_type_code, COUNT(*) AS forms,
       AVG(date_diff('day', allowed_stay_date, departure_date)) AS mean_gap_days,
       CAST(MIN(date_diff('day', allowed_stay_date, departure_date)) AS INTEGER) AS min_gap_days,
       CAST(MAX(date_diff('day', allowed_stay_date, departure_date)) AS INTEGER) AS max_gap_days,
       COUNT(*) FILTER (WHERE departure_date > allowed_stay_date) * 100.0 / COUNT(*) AS late_pct,
       COUNT(*) FILTER (WHERE date_diff('day', allowed_stay_date, departure_date) < -30) * 100.0
         / COUNT(*) AS early_30d_pct
FROM arrivals_fact
WHERE departure_date IS NOT NULL AND allowed_stay_date IS NOT NULL
GROUP BY visa_type_code
