-- uses: arrivals_fact
SELECT * FROM (
  SELECT report_year, report_month, airline_code, COUNT(*) AS arrivals,
         CAST(rank() OVER (PARTITION BY report_year, report_month ORDER BY COUNT(*) DESC) AS INTEGER) AS rank
  FROM arrivals_fact WHERE airline_code IS NOT NULL
  GROUP BY report_year, report_month, airline_code
) WHERE rank <= 10
