SELECT CAST(id AS SMALLINT) AS id, mode AS name FROM visa_modes
