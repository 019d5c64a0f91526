SELECT cicid, i94yr, i94mon, COUNT(*) AS copies FROM arrival_records
GROUP BY cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir,
  i94visa, count, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto,
  gender, insnum, airline, admnum, fltno, visatype
HAVING COUNT(*) > 1
