-- uses: arrivals_fact
SELECT CAST(floor(person_age / 10) * 10 AS INTEGER) AS age_band, gender, COUNT(*) AS arrivals
FROM arrivals_fact GROUP BY 1, 2
