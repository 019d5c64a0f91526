WITH typed AS (
  SELECT
    CAST(trunc(cicid) AS BIGINT) AS id,
    CAST(trunc(i94yr) AS SMALLINT) AS report_year,
    CAST(trunc(i94mon) AS SMALLINT) AS report_month,
    CAST(CAST(trunc(i94cit) AS INTEGER) AS VARCHAR) AS birth_country_code,
    CAST(CAST(trunc(i94res) AS INTEGER) AS VARCHAR) AS residence_country_code,
    gender,
    CAST(trunc(biryear) AS SMALLINT) AS birth_year,
    CAST(trunc(i94bir) AS SMALLINT) AS person_age,
    CAST(trunc(admnum) AS BIGINT) AS admission_number,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
         THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS added_date,
    i94port AS us_airport_code,
    i94addr AS us_state_code,
    CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrival_date,
    CAST(trunc(i94mode) AS SMALLINT) AS arrival_type_id,
    CAST(trunc(i94visa) AS SMALLINT) AS visa_mode_id,
    visatype AS visa_type_code,
    airline AS airline_code,
    fltno AS flight_number,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{7}') THEN lpad(dtaddto, 8, '0') ELSE dtaddto END
      AS mdy,
    CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS DATE) AS departure_date
  FROM arrival_records
)
SELECT id, report_year, report_month, birth_country_code, residence_country_code, gender,
       birth_year, person_age, admission_number, added_date, us_airport_code, us_state_code,
       arrival_date, arrival_type_id, visa_mode_id, visa_type_code, airline_code,
       flight_number,
       CASE WHEN regexp_full_match(mdy, '[0-9]{8}')
            THEN CAST(try_strptime(mdy, '%m%d%Y') AS DATE) END AS allowed_stay_date,
       departure_date
FROM typed
WHERE birth_country_code IN (SELECT CAST(code AS VARCHAR) FROM country_codes)
  AND residence_country_code IN (SELECT CAST(code AS VARCHAR) FROM country_codes)
  AND us_state_code IN (SELECT code FROM state_codes)
  AND visa_mode_id IN (SELECT id FROM visa_modes)
  AND visa_type_code IN (SELECT code FROM visa_types)
  AND arrival_type_id IN (SELECT id FROM arrival_modes)
