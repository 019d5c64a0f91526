WITH typed AS (
  SELECT
    CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS BIGINT) AS i94yr,
    CAST(trunc(i94mon) AS BIGINT) AS i94mon, CAST(trunc(i94cit) AS BIGINT) AS i94cit,
    CAST(trunc(i94res) AS BIGINT) AS i94res, i94port,
    CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrdate,
    CAST(trunc(i94mode) AS BIGINT) AS i94mode, i94addr,
    CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS DATE) AS depdate,
    CAST(trunc(i94bir) AS BIGINT) AS i94bir, CAST(trunc(i94visa) AS BIGINT) AS i94visa,
    count,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
         THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS dtadfile,
    entdepa, entdepd, matflag, CAST(trunc(biryear) AS BIGINT) AS biryear, dtaddto, gender,
    airline, CAST(trunc(admnum) AS BIGINT) AS admnum, fltno,
    upper(regexp_replace(visatype, '^\s+|\s+$', '', 'g')) AS visatype
  FROM arrival_records
)
SELECT * FROM typed
WHERE CAST(i94cit AS VARCHAR) IN (SELECT CAST(code AS VARCHAR) FROM country_codes)
  AND CAST(i94res AS VARCHAR) IN (SELECT CAST(code AS VARCHAR) FROM country_codes)
  AND i94addr IN (SELECT code FROM state_codes)
  AND i94visa IN (SELECT id FROM visa_modes)
  AND visatype IN (SELECT code FROM visa_types)
  AND i94mode IN (SELECT id FROM arrival_modes)
  AND i94port IN (SELECT code FROM port_codes)
