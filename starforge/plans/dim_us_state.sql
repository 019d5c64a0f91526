-- uses: clean_demographics
WITH cities AS (
  SELECT city, us_state_code, us_state_name, median_age, male_count, female_count,
         total_population, veteran_count, foreigner_count, avg_household_size,
         SUM(CASE WHEN race = 'American Indian and Alaska Native' THEN race_count END) AS indian_count,
         SUM(CASE WHEN race = 'Asian' THEN race_count END) AS asian_count,
         SUM(CASE WHEN race = 'Black or African-American' THEN race_count END) AS black_count,
         SUM(CASE WHEN race = 'Hispanic or Latino' THEN race_count END) AS hispanic_count,
         SUM(CASE WHEN race = 'White' THEN race_count END) AS white_count
  FROM clean_demographics
  GROUP BY ALL
), pct AS (
  SELECT *,
    CASE WHEN total_population <> 0 THEN male_count / total_population * 100 END AS male_pct,
    CASE WHEN total_population <> 0 THEN female_count / total_population * 100 END AS female_pct,
    CASE WHEN total_population <> 0 THEN veteran_count / total_population * 100 END AS veteran_pct,
    CASE WHEN total_population <> 0 THEN foreigner_count / total_population * 100 END AS foreigner_pct,
    CASE WHEN total_population <> 0 THEN indian_count / total_population * 100 END AS indian_pct,
    CASE WHEN total_population <> 0 THEN asian_count / total_population * 100 END AS asian_pct,
    CASE WHEN total_population <> 0 THEN black_count / total_population * 100 END AS black_pct,
    CASE WHEN total_population <> 0 THEN hispanic_count / total_population * 100 END AS hispanic_pct,
    CASE WHEN total_population <> 0 THEN white_count / total_population * 100 END AS white_pct
  FROM cities
)
SELECT us_state_code, us_state_name,
  CAST(SUM(male_count) AS INTEGER) AS male_count,
  CAST(SUM(female_count) AS INTEGER) AS female_count,
  CAST(SUM(total_population) AS BIGINT) AS total_population,
  CAST(SUM(veteran_count) AS INTEGER) AS veteran_count,
  CAST(SUM(foreigner_count) AS INTEGER) AS foreigner_count,
  CAST(SUM(indian_count) AS INTEGER) AS indian_count,
  CAST(SUM(asian_count) AS INTEGER) AS asian_count,
  CAST(SUM(black_count) AS INTEGER) AS black_count,
  CAST(SUM(hispanic_count) AS INTEGER) AS hispanic_count,
  CAST(SUM(white_count) AS INTEGER) AS white_count,
  CAST(round(CAST(AVG(male_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS male_pct,
  CAST(round(CAST(AVG(female_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS female_pct,
  CAST(round(CAST(AVG(veteran_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS veteran_pct,
  CAST(round(CAST(AVG(foreigner_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS foreigner_pct,
  CAST(round(CAST(AVG(indian_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS indian_pct,
  CAST(round(CAST(AVG(asian_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS asian_pct,
  CAST(round(CAST(AVG(black_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS black_pct,
  CAST(round(CAST(AVG(hispanic_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS hispanic_pct,
  CAST(round(CAST(AVG(white_pct) AS DECIMAL(28,6)), 2) AS DECIMAL(5,2)) AS white_pct,
  CAST(AVG(median_age) AS FLOAT) AS median_age,
  CAST(AVG(avg_household_size) AS FLOAT) AS avg_household_size
FROM pct
GROUP BY us_state_code, us_state_name
