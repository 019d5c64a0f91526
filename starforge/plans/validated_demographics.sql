SELECT city, state AS state_name, median_age, male_population, female_population, total_population,
       number_of_veterans AS veterans_count, foreign_born AS foreigners_count,
       average_household_size AS avg_household_size, state_code, race, "count" AS race_count
FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
