-- uses: arrivals_fact, dim_date, dim_country, dim_us_airport, dim_us_state, dim_arrival_type, dim_visa_mode, dim_visa_type
SELECT 'birth_country_code' AS fk_column, 'dim_country.code' AS referenced,
  COUNT(*) FILTER (WHERE birth_country_code NOT IN (SELECT code FROM dim_country)) AS orphan_rows,
  COUNT(DISTINCT birth_country_code) FILTER (WHERE birth_country_code NOT IN (SELECT code FROM dim_country)) AS orphan_values FROM arrivals_fact
UNION ALL SELECT 'residence_country_code', 'dim_country.code',
  COUNT(*) FILTER (WHERE residence_country_code NOT IN (SELECT code FROM dim_country)),
  COUNT(DISTINCT residence_country_code) FILTER (WHERE residence_country_code NOT IN (SELECT code FROM dim_country)) FROM arrivals_fact
UNION ALL SELECT 'added_date', 'dim_date.date',
  COUNT(*) FILTER (WHERE added_date NOT IN (SELECT date FROM dim_date)),
  COUNT(DISTINCT added_date) FILTER (WHERE added_date NOT IN (SELECT date FROM dim_date)) FROM arrivals_fact
UNION ALL SELECT 'us_airport_code', 'dim_us_airport.local_code',
  COUNT(*) FILTER (WHERE us_airport_code NOT IN (SELECT local_code FROM dim_us_airport)),
  COUNT(DISTINCT us_airport_code) FILTER (WHERE us_airport_code NOT IN (SELECT local_code FROM dim_us_airport)) FROM arrivals_fact
UNION ALL SELECT 'us_state_code', 'dim_us_state.us_state_code',
  COUNT(*) FILTER (WHERE us_state_code NOT IN (SELECT us_state_code FROM dim_us_state)),
  COUNT(DISTINCT us_state_code) FILTER (WHERE us_state_code NOT IN (SELECT us_state_code FROM dim_us_state)) FROM arrivals_fact
UNION ALL SELECT 'arrival_date', 'dim_date.date',
  COUNT(*) FILTER (WHERE arrival_date NOT IN (SELECT date FROM dim_date)),
  COUNT(DISTINCT arrival_date) FILTER (WHERE arrival_date NOT IN (SELECT date FROM dim_date)) FROM arrivals_fact
UNION ALL SELECT 'arrival_type_id', 'dim_arrival_type.id',
  COUNT(*) FILTER (WHERE arrival_type_id NOT IN (SELECT id FROM dim_arrival_type)),
  COUNT(DISTINCT arrival_type_id) FILTER (WHERE arrival_type_id NOT IN (SELECT id FROM dim_arrival_type)) FROM arrivals_fact
UNION ALL SELECT 'visa_mode_id', 'dim_visa_mode.id',
  COUNT(*) FILTER (WHERE visa_mode_id NOT IN (SELECT id FROM dim_visa_mode)),
  COUNT(DISTINCT visa_mode_id) FILTER (WHERE visa_mode_id NOT IN (SELECT id FROM dim_visa_mode)) FROM arrivals_fact
UNION ALL SELECT 'visa_type_code', 'dim_visa_type.code',
  COUNT(*) FILTER (WHERE visa_type_code NOT IN (SELECT code FROM dim_visa_type)),
  COUNT(DISTINCT visa_type_code) FILTER (WHERE visa_type_code NOT IN (SELECT code FROM dim_visa_type)) FROM arrivals_fact
UNION ALL SELECT 'allowed_stay_date', 'dim_date.date',
  COUNT(*) FILTER (WHERE allowed_stay_date NOT IN (SELECT date FROM dim_date)),
  COUNT(DISTINCT allowed_stay_date) FILTER (WHERE allowed_stay_date NOT IN (SELECT date FROM dim_date)) FROM arrivals_fact
UNION ALL SELECT 'departure_date', 'dim_date.date',
  COUNT(*) FILTER (WHERE departure_date NOT IN (SELECT date FROM dim_date)),
  COUNT(DISTINCT departure_date) FILTER (WHERE departure_date NOT IN (SELECT date FROM dim_date)) FROM arrivals_fact
