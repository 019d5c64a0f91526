SELECT CAST(try_cast(trim(dtadfile) AS DOUBLE) AS INTEGER) AS dtadfile,
       CAST(try_cast(trim(fltno) AS DOUBLE) AS SMALLINT) AS fltno,
       CAST(try_cast(trim(insnum) AS DOUBLE) AS INTEGER) AS insnum
FROM arrival_records
