-- uses: arrivals_fact
SELECT visa_type_code, COUNT(*) AS arrivals, COUNT(stay_days) AS with_stay,
       AVG(stay_days) AS mean_stay, MIN(stay_days) AS min_stay, MAX(stay_days) AS max_stay
FROM arrivals_fact GROUP BY visa_type_code
