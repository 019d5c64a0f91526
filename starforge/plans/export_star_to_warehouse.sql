-- uses: arrivals_fact, dim_date, dim_country, dim_us_airport, dim_us_state, dim_arrival_type, dim_visa_mode, dim_visa_type
SELECT 'dim_arrival_type' AS table_name, 'replace' AS mode, COUNT(*) AS rows FROM dim_arrival_type
UNION ALL SELECT 'dim_visa_type', 'replace', COUNT(*) FROM dim_visa_type
UNION ALL SELECT 'dim_visa_mode', 'replace', COUNT(*) FROM dim_visa_mode
UNION ALL SELECT 'dim_date', 'replace', COUNT(*) FROM dim_date
UNION ALL SELECT 'dim_country', 'replace', COUNT(*) FROM dim_country
UNION ALL SELECT 'dim_us_airport', 'replace', COUNT(*) FROM dim_us_airport
UNION ALL SELECT 'dim_us_state', 'replace', COUNT(*) FROM dim_us_state
UNION ALL SELECT 'fact_immigration', 'append', COUNT(*) FROM arrivals_fact
