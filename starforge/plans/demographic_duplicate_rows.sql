SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, state, race) AS rn FROM city_demographics
) WHERE rn > 1
