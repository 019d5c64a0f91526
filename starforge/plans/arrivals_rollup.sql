-- uses: arrivals_fact
SELECT us_state_code, residence_country_code, visa_mode_id, arrival_month,
       list_filter([CASE WHEN grouping(us_state_code) = 0 THEN 'us_state_code' END,
                    CASE WHEN grouping(residence_country_code) = 0 THEN 'residence_country_code' END,
                    CASE WHEN grouping(visa_mode_id) = 0 THEN 'visa_mode_id' END,
                    CASE WHEN grouping(arrival_month) = 0 THEN 'arrival_month' END], lambda x: x IS NOT NULL) AS grouped_by,
       count(*) AS arrivals
FROM (SELECT *, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month FROM arrivals_fact)
GROUP BY CUBE (us_state_code, residence_country_code, visa_mode_id, arrival_month)
