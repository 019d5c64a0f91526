-- uses: arrivals_fact, dim_us_state
SELECT a.us_state_code, a.arrivals, s.total_population,
       CASE WHEN s.total_population <> 0 THEN a.arrivals * 1000.0 / s.total_population END AS per_1000
FROM (SELECT us_state_code, COUNT(*) AS arrivals FROM arrivals_fact
      WHERE us_state_code IS NOT NULL GROUP BY 1) a
LEFT JOIN (SELECT us_state_code, CAST(SUM(total_population) AS BIGINT) AS total_population
           FROM dim_us_state GROUP BY 1) s ON a.us_state_code = s.us_state_code
