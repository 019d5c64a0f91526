-- uses: arrivals_fact, dim_date, dim_country, dim_us_airport, dim_us_state, dim_arrival_type, dim_visa_mode, dim_visa_type
SELECT 'dim_arrival_type' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS null_violations, 0 AS length_violations FROM dim_arrival_type
UNION ALL SELECT 'dim_arrival_type', 'name', COUNT(*) FILTER (WHERE name IS NULL), COUNT(*) FILTER (WHERE length(name) > 50) FROM dim_arrival_type
UNION ALL SELECT 'dim_visa_type', 'code', COUNT(*) FILTER (WHERE code IS NULL), COUNT(*) FILTER (WHERE length(code) > 3) FROM dim_visa_type
UNION ALL SELECT 'dim_visa_type', 'mode', COUNT(*) FILTER (WHERE mode IS NULL), COUNT(*) FILTER (WHERE length(mode) > 50) FROM dim_visa_type
UNION ALL SELECT 'dim_visa_type', 'description', COUNT(*) FILTER (WHERE description IS NULL), COUNT(*) FILTER (WHERE length(description) > 255) FROM dim_visa_type
UNION ALL SELECT 'dim_visa_mode', 'id', COUNT(*) FILTER (WHERE id IS NULL), 0 FROM dim_visa_mode
UNION ALL SELECT 'dim_visa_mode', 'name', COUNT(*) FILTER (WHERE name IS NULL), COUNT(*) FILTER (WHERE length(name) > 50) FROM dim_visa_mode
UNION ALL SELECT 'dim_date', 'date', COUNT(*) FILTER (WHERE date IS NULL), 0 FROM dim_date
UNION ALL SELECT 'dim_date', 'year', COUNT(*) FILTER (WHERE year IS NULL), 0 FROM dim_date
UNION ALL SELECT 'dim_date', 'quarter', COUNT(*) FILTER (WHERE quarter IS NULL), 0 FROM dim_date
UNION ALL SELECT 'dim_date', 'month', COUNT(*) FILTER (WHERE month IS NULL), 0 FROM dim_date
UNION ALL SELECT 'dim_date', 'day_of_week', COUNT(*) FILTER (WHERE day_of_week IS NULL), 0 FROM dim_date
UNION ALL SELECT 'dim_date', 'day_of_month', COUNT(*) FILTER (WHERE day_of_month IS NULL), 0 FROM dim_date
UNION ALL SELECT 'dim_date', 'day_of_year', COUNT(*) FILTER (WHERE day_of_year IS NULL), 0 FROM dim_date
UNION ALL SELECT 'dim_date', 'week_of_year', COUNT(*) FILTER (WHERE week_of_year IS NULL), 0 FROM dim_date
UNION ALL SELECT 'dim_country', 'code', COUNT(*) FILTER (WHERE code IS NULL), COUNT(*) FILTER (WHERE length(code) > 3) FROM dim_country
UNION ALL SELECT 'dim_country', 'name', COUNT(*) FILTER (WHERE name IS NULL), COUNT(*) FILTER (WHERE length(name) > 100) FROM dim_country
UNION ALL SELECT 'dim_us_airport', 'local_code', COUNT(*) FILTER (WHERE local_code IS NULL), COUNT(*) FILTER (WHERE length(local_code) > 5) FROM dim_us_airport
UNION ALL SELECT 'dim_us_airport', 'type', COUNT(*) FILTER (WHERE type IS NULL), COUNT(*) FILTER (WHERE length(type) > 50) FROM dim_us_airport
UNION ALL SELECT 'dim_us_airport', 'name', COUNT(*) FILTER (WHERE name IS NULL), COUNT(*) FILTER (WHERE length(name) > 300) FROM dim_us_airport
UNION ALL SELECT 'dim_us_airport', 'us_state_code', COUNT(*) FILTER (WHERE us_state_code IS NULL), COUNT(*) FILTER (WHERE length(us_state_code) > 3) FROM dim_us_airport
UNION ALL SELECT 'dim_us_airport', 'municipality', 0, COUNT(*) FILTER (WHERE length(municipality) > 100) FROM dim_us_airport
UNION ALL SELECT 'dim_us_airport', 'coordinates', 0, COUNT(*) FILTER (WHERE length(coordinates) > 200) FROM dim_us_airport
UNION ALL SELECT 'dim_us_state', 'us_state_code', COUNT(*) FILTER (WHERE us_state_code IS NULL), COUNT(*) FILTER (WHERE length(us_state_code) > 3) FROM dim_us_state
UNION ALL SELECT 'dim_us_state', 'us_state_name', COUNT(*) FILTER (WHERE us_state_name IS NULL), COUNT(*) FILTER (WHERE length(us_state_name) > 100) FROM dim_us_state
UNION ALL SELECT 'fact_immigration', 'id', COUNT(*) FILTER (WHERE id IS NULL), 0 FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'report_year', COUNT(*) FILTER (WHERE report_year IS NULL), 0 FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'report_month', COUNT(*) FILTER (WHERE report_month IS NULL), 0 FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'birth_country_code', 0, COUNT(*) FILTER (WHERE length(birth_country_code) > 3) FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'residence_country_code', 0, COUNT(*) FILTER (WHERE length(residence_country_code) > 3) FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'gender', 0, COUNT(*) FILTER (WHERE length(gender) > 1) FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'us_airport_code', 0, COUNT(*) FILTER (WHERE length(us_airport_code) > 5) FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'us_state_code', 0, COUNT(*) FILTER (WHERE length(us_state_code) > 3) FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'visa_type_code', 0, COUNT(*) FILTER (WHERE length(visa_type_code) > 3) FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'airline_code', 0, COUNT(*) FILTER (WHERE length(airline_code) > 10) FROM arrivals_fact
UNION ALL SELECT 'fact_immigration', 'flight_number', 0, COUNT(*) FILTER (WHERE length(flight_number) > 10) FROM arrivals_fact
