-- uses: arrivals_fact, dim_country
SELECT f.us_state_code, CAST(floor(c.avg_temp_cels / 5) * 5 AS INTEGER) AS temp_band,
       COUNT(*) AS arrivals
FROM arrivals_fact f LEFT JOIN dim_country c ON f.residence_country_code = c.code
GROUP BY 1, 2
