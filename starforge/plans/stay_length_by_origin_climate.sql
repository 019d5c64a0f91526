-- uses: arrivals_fact, dim_country
SELECT CAST(floor(c.avg_temp_cels / 5) * 5 AS INTEGER) AS temp_band, f.visa_mode_id,
       COUNT(*) AS forms, AVG(f.stay_days) AS mean_stay,
       quantile_cont(f.stay_days, 0.5) AS median_stay
FROM arrivals_fact f LEFT JOIN dim_country c ON f.residence_country_code = c.code
WHERE f.stay_days IS NOT NULL
GROUP BY 1, 2
