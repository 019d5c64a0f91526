SELECT city, state AS us_state_name, CAST(median_age AS FLOAT) AS median_age,
       CAST(male_population AS INTEGER) AS male_count,
       CAST(female_population AS INTEGER) AS female_count,
       CAST(total_population AS BIGINT) AS total_population,
       CAST(number_of_veterans AS INTEGER) AS veteran_count,
       CAST(foreign_born AS INTEGER) AS foreigner_count,
       CAST(average_household_size AS FLOAT) AS avg_household_size,
       upper(state_code) AS us_state_code, race, CAST(count AS BIGINT) AS race_count
FROM city_demographics
