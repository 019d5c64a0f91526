WITH b AS (
  SELECT CAST(floor(cicid / 10000) AS BIGINT) AS block, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE cicid IS NULL OR isnan(cicid)) AS cicid,
    COUNT(*) FILTER (WHERE i94yr IS NULL OR isnan(i94yr)) AS i94yr,
    COUNT(*) FILTER (WHERE i94mon IS NULL OR isnan(i94mon)) AS i94mon,
    COUNT(*) FILTER (WHERE i94cit IS NULL OR isnan(i94cit)) AS i94cit,
    COUNT(*) FILTER (WHERE i94res IS NULL OR isnan(i94res)) AS i94res,
    COUNT(*) FILTER (WHERE i94port IS NULL) AS i94port,
    COUNT(*) FILTER (WHERE arrdate IS NULL OR isnan(arrdate)) AS arrdate,
    COUNT(*) FILTER (WHERE i94mode IS NULL OR isnan(i94mode)) AS i94mode,
    COUNT(*) FILTER (WHERE i94addr IS NULL) AS i94addr,
    COUNT(*) FILTER (WHERE depdate IS NULL OR isnan(depdate)) AS depdate,
    COUNT(*) FILTER (WHERE i94bir IS NULL OR isnan(i94bir)) AS i94bir,
    COUNT(*) FILTER (WHERE i94visa IS NULL OR isnan(i94visa)) AS i94visa,
    COUNT(*) FILTER (WHERE count IS NULL OR isnan(count)) AS count,
    COUNT(*) FILTER (WHERE dtadfile IS NULL) AS dtadfile,
    COUNT(*) FILTER (WHERE visapost IS NULL) AS visapost,
    COUNT(*) FILTER (WHERE occup IS NULL) AS occup,
    COUNT(*) FILTER (WHERE entdepa IS NULL) AS entdepa,
    COUNT(*) FILTER (WHERE entdepd IS NULL) AS entdepd,
    COUNT(*) FILTER (WHERE entdepu IS NULL) AS entdepu,
    COUNT(*) FILTER (WHERE matflag IS NULL) AS matflag,
    COUNT(*) FILTER (WHERE biryear IS NULL OR isnan(biryear)) AS biryear,
    COUNT(*) FILTER (WHERE dtaddto IS NULL) AS dtaddto,
    COUNT(*) FILTER (WHERE gender IS NULL) AS gender,
    COUNT(*) FILTER (WHERE insnum IS NULL) AS insnum,
    COUNT(*) FILTER (WHERE airline IS NULL) AS airline,
    COUNT(*) FILTER (WHERE admnum IS NULL OR isnan(admnum)) AS admnum,
    COUNT(*) FILTER (WHERE fltno IS NULL) AS fltno,
    COUNT(*) FILTER (WHERE visatype IS NULL) AS visatype
  FROM arrival_records GROUP BY 1
), u AS (
  UNPIVOT b ON COLUMNS(* EXCLUDE (block, n)) INTO NAME column_name VALUE missing
)
SELECT block, column_name, missing / n AS missing_share
FROM u WHERE column_name IN (SELECT column_name FROM u GROUP BY 1 HAVING SUM(missing) > 0)
