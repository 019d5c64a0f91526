SELECT * FROM arrival_records WHERE i94yr = 2016 AND i94mon = 4
