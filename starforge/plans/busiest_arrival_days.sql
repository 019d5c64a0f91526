-- uses: arrivals_fact
SELECT * FROM (
  SELECT report_year, report_month, arrival_date, COUNT(*) AS arrivals,
         CAST(rank() OVER (PARTITION BY report_year, report_month ORDER BY COUNT(*) DESC) AS INTEGER) AS rank
  FROM arrivals_fact WHERE arrival_date IS NOT NULL
  GROUP BY report_year, report_month, arrival_date
) WHERE rank <= 3
