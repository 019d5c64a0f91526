-- uses: arrivals_fact, dim_date, dim_country, dim_us_airport, dim_us_state, dim_arrival_type, dim_visa_mode, dim_visa_type
SELECT f.id, f.report_year, f.report_month, bc.name AS birth_country_name,
       rc.name AS residence_country_name, rc.avg_temp_cels AS residence_avg_temp_cels,
       ap.name AS us_airport_name, st.us_state_name, atp.name AS arrival_type_name,
       vm.name AS visa_mode_name, vt.mode AS visa_type_mode, d.year AS arrival_year,
       d.month AS arrival_month, d.day_of_week AS arrival_day_of_week, f.stay_days
FROM arrivals_fact f
LEFT JOIN dim_country bc ON f.birth_country_code = bc.code
LEFT JOIN dim_country rc ON f.residence_country_code = rc.code
LEFT JOIN dim_us_airport ap ON f.us_airport_code = ap.local_code
LEFT JOIN dim_us_state st ON f.us_state_code = st.us_state_code
LEFT JOIN dim_arrival_type atp ON f.arrival_type_id = atp.id
LEFT JOIN dim_visa_mode vm ON f.visa_mode_id = vm.id
LEFT JOIN dim_visa_type vt ON f.visa_type_code = vt.code
LEFT JOIN dim_date d ON f.arrival_date = d.date
