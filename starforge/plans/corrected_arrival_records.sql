SELECT cicid, COUNT(*) AS versions,
  list_sort(list_filter([
    CASE WHEN COUNT(DISTINCT i94yr) > 1 OR (COUNT(i94yr) > 0 AND COUNT(i94yr) < COUNT(*)) THEN 'i94yr' END,
    CASE WHEN COUNT(DISTINCT i94mon) > 1 OR (COUNT(i94mon) > 0 AND COUNT(i94mon) < COUNT(*)) THEN 'i94mon' END,
    CASE WHEN COUNT(DISTINCT i94cit) > 1 OR (COUNT(i94cit) > 0 AND COUNT(i94cit) < COUNT(*)) THEN 'i94cit' END,
    CASE WHEN COUNT(DISTINCT i94res) > 1 OR (COUNT(i94res) > 0 AND COUNT(i94res) < COUNT(*)) THEN 'i94res' END,
    CASE WHEN COUNT(DISTINCT i94port) > 1 OR (COUNT(i94port) > 0 AND COUNT(i94port) < COUNT(*)) THEN 'i94port' END,
    CASE WHEN COUNT(DISTINCT arrdate) > 1 OR (COUNT(arrdate) > 0 AND COUNT(arrdate) < COUNT(*)) THEN 'arrdate' END,
    CASE WHEN COUNT(DISTINCT i94mode) > 1 OR (COUNT(i94mode) > 0 AND COUNT(i94mode) < COUNT(*)) THEN 'i94mode' END,
    CASE WHEN COUNT(DISTINCT i94addr) > 1 OR (COUNT(i94addr) > 0 AND COUNT(i94addr) < COUNT(*)) THEN 'i94addr' END,
    CASE WHEN COUNT(DISTINCT depdate) > 1 OR (COUNT(depdate) > 0 AND COUNT(depdate) < COUNT(*)) THEN 'depdate' END,
    CASE WHEN COUNT(DISTINCT i94bir) > 1 OR (COUNT(i94bir) > 0 AND COUNT(i94bir) < COUNT(*)) THEN 'i94bir' END,
    CASE WHEN COUNT(DISTINCT i94visa) > 1 OR (COUNT(i94visa) > 0 AND COUNT(i94visa) < COUNT(*)) THEN 'i94visa' END,
    CASE WHEN COUNT(DISTINCT count) > 1 OR (COUNT(count) > 0 AND COUNT(count) < COUNT(*)) THEN 'count' END,
    CASE WHEN COUNT(DISTINCT dtadfile) > 1 OR (COUNT(dtadfile) > 0 AND COUNT(dtadfile) < COUNT(*)) THEN 'dtadfile' END,
    CASE WHEN COUNT(DISTINCT visapost) > 1 OR (COUNT(visapost) > 0 AND COUNT(visapost) < COUNT(*)) THEN 'visapost' END,
    CASE WHEN COUNT(DISTINCT occup) > 1 OR (COUNT(occup) > 0 AND COUNT(occup) < COUNT(*)) THEN 'occup' END,
    CASE WHEN COUNT(DISTINCT entdepa) > 1 OR (COUNT(entdepa) > 0 AND COUNT(entdepa) < COUNT(*)) THEN 'entdepa' END,
    CASE WHEN COUNT(DISTINCT entdepd) > 1 OR (COUNT(entdepd) > 0 AND COUNT(entdepd) < COUNT(*)) THEN 'entdepd' END,
    CASE WHEN COUNT(DISTINCT entdepu) > 1 OR (COUNT(entdepu) > 0 AND COUNT(entdepu) < COUNT(*)) THEN 'entdepu' END,
    CASE WHEN COUNT(DISTINCT matflag) > 1 OR (COUNT(matflag) > 0 AND COUNT(matflag) < COUNT(*)) THEN 'matflag' END,
    CASE WHEN COUNT(DISTINCT biryear) > 1 OR (COUNT(biryear) > 0 AND COUNT(biryear) < COUNT(*)) THEN 'biryear' END,
    CASE WHEN COUNT(DISTINCT dtaddto) > 1 OR (COUNT(dtaddto) > 0 AND COUNT(dtaddto) < COUNT(*)) THEN 'dtaddto' END,
    CASE WHEN COUNT(DISTINCT gender) > 1 OR (COUNT(gender) > 0 AND COUNT(gender) < COUNT(*)) THEN 'gender' END,
    CASE WHEN COUNT(DISTINCT insnum) > 1 OR (COUNT(insnum) > 0 AND COUNT(insnum) < COUNT(*)) THEN 'insnum' END,
    CASE WHEN COUNT(DISTINCT airline) > 1 OR (COUNT(airline) > 0 AND COUNT(airline) < COUNT(*)) THEN 'airline' END,
    CASE WHEN COUNT(DISTINCT admnum) > 1 OR (COUNT(admnum) > 0 AND COUNT(admnum) < COUNT(*)) THEN 'admnum' END,
    CASE WHEN COUNT(DISTINCT fltno) > 1 OR (COUNT(fltno) > 0 AND COUNT(fltno) < COUNT(*)) THEN 'fltno' END,
    CASE WHEN COUNT(DISTINCT visatype) > 1 OR (COUNT(visatype) > 0 AND COUNT(visatype) < COUNT(*)) THEN 'visatype' END
  ], lambda x: x IS NOT NULL)) AS changed_columns
FROM (SELECT DISTINCT * FROM arrival_records)
GROUP BY cicid
HAVING COUNT(*) >= 2
