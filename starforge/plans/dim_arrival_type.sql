SELECT CAST(id AS SMALLINT) AS id, name FROM arrival_modes
