-- uses: arrivals_fact
SELECT f.visa_mode_id, m.mode AS visa_mode, CAST(year(f.arrival_date) AS SMALLINT) AS year,
       CAST(month(f.arrival_date) AS SMALLINT) AS month, COUNT(*) AS arrivals
FROM arrivals_fact f LEFT JOIN visa_modes m ON f.visa_mode_id = m.id
WHERE f.arrival_date IS NOT NULL
GROUP BY 1, 2, 3, 4
