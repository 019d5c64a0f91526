-- uses: arrivals_fact, dim_date, dim_country, dim_us_airport, dim_us_state, dim_arrival_type, dim_visa_mode, dim_visa_type
SELECT name, 1 AS expected, actual, actual = 1 AS passed FROM (
  SELECT 'dim_arrival_type' AS name, CAST((SELECT COUNT(*) > 0 FROM dim_arrival_type) AS BIGINT) AS actual
  UNION ALL SELECT 'dim_visa_type', CAST((SELECT COUNT(*) > 0 FROM dim_visa_type) AS BIGINT)
  UNION ALL SELECT 'dim_visa_mode', CAST((SELECT COUNT(*) > 0 FROM dim_visa_mode) AS BIGINT)
  UNION ALL SELECT 'dim_date', CAST((SELECT COUNT(*) > 0 FROM dim_date) AS BIGINT)
  UNION ALL SELECT 'dim_country', CAST((SELECT COUNT(*) > 0 FROM dim_country) AS BIGINT)
  UNION ALL SELECT 'dim_us_airport', CAST((SELECT COUNT(*) > 0 FROM dim_us_airport) AS BIGINT)
  UNION ALL SELECT 'dim_us_state', CAST((SELECT COUNT(*) > 0 FROM dim_us_state) AS BIGINT)
  UNION ALL SELECT 'fact_immigration', CAST((SELECT COUNT(*) > 0 FROM arrivals_fact) AS BIGINT)
)
