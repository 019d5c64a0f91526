SELECT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir,
       i94visa, count, dtadfile, entdepa, entdepd, matflag, biryear, dtaddto, gender, airline,
       admnum, fltno, visatype
FROM arrival_records
