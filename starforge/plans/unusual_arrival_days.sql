-- uses: arrivals_fact
WITH span AS (
  SELECT min(make_date(report_year, report_month, 1)) AS a, last_day(max(make_date(report_year, report_month, 1))) AS b FROM arrivals_fact
), calendar AS (
  SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS arrival_date FROM span
), days AS (
  SELECT us_airport_code, arrival_date, coalesce(n, 0) AS arrivals
  FROM (SELECT DISTINCT us_airport_code FROM arrivals_fact) CROSS JOIN calendar
  LEFT JOIN (SELECT us_airport_code, arrival_date, count(*) AS n FROM arrivals_fact GROUP BY ALL) USING (us_airport_code, arrival_date)
), earlier AS (
  SELECT d.us_airport_code, d.arrival_date, d.arrivals, median(e.arrivals) AS usual, list(e.arrivals) AS seen
  FROM days d JOIN days e ON d.us_airport_code = e.us_airport_code AND date_diff('day', e.arrival_date, d.arrival_date) IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL HAVING count(*) = 8
), judged AS (
  SELECT *, greatest(list_median(list_transform(seen, lambda x: abs(x - usual))), 1.0) AS spread FROM earlier
)
SELECT us_airport_code, arrival_date, arrivals, usual, spread FROM judged WHERE abs(arrivals - usual) > 5 * spread
