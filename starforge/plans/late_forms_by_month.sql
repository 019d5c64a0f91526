-- uses: arrivals_fact
SELECT report_year, report_month, COUNT(*) AS forms,
       COUNT(*) FILTER (WHERE arrival_date < make_date(report_year, report_month, 1)) AS late,
       COUNT(*) FILTER (WHERE arrival_date < make_date(report_year, report_month, 1)) * 100.0
         / COUNT(*) AS late_pct
FROM arrivals_fact GROUP BY report_year, report_month
