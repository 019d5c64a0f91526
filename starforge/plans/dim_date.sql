-- uses: arrivals_fact
WITH d AS (
  SELECT added_date AS date FROM arrivals_fact UNION
  SELECT arrival_date FROM arrivals_fact UNION
  SELECT allowed_stay_date FROM arrivals_fact UNION
  SELECT departure_date FROM arrivals_fact
)
SELECT date,
  CAST(year(date) AS SMALLINT) AS year,
  CAST(quarter(date) AS SMALLINT) AS quarter,
  CAST(month(date) AS SMALLINT) AS month,
  CAST(dayofweek(date) + 1 AS SMALLINT) AS day_of_week,
  CAST(day(date) AS SMALLINT) AS day_of_month,
  CAST(dayofyear(date) AS SMALLINT) AS day_of_year,
  CAST(weekofyear(date) AS SMALLINT) AS week_of_year
FROM d WHERE date IS NOT NULL
