SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY depdate DESC NULLS LAST,
    i94yr NULLS FIRST, i94mon NULLS FIRST, i94cit NULLS FIRST, i94res NULLS FIRST,
    i94port NULLS FIRST, arrdate NULLS FIRST, i94mode NULLS FIRST, i94addr NULLS FIRST,
    i94bir NULLS FIRST, i94visa NULLS FIRST, count NULLS FIRST, dtadfile NULLS FIRST,
    visapost NULLS FIRST, occup NULLS FIRST, entdepa NULLS FIRST, entdepd NULLS FIRST,
    entdepu NULLS FIRST, matflag NULLS FIRST, biryear NULLS FIRST, dtaddto NULLS FIRST,
    gender NULLS FIRST, insnum NULLS FIRST, airline NULLS FIRST, admnum NULLS FIRST,
    fltno NULLS FIRST, visatype NULLS FIRST) AS rn
  FROM arrival_records
) WHERE rn = 1
