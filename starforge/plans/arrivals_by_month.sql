-- uses: arrivals_fact, dim_date
SELECT d.year, d.month, COUNT(*) AS arrivals
FROM arrivals_fact f JOIN dim_date d ON f.arrival_date = d.date
GROUP BY d.year, d.month
