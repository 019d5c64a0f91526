-- uses: arrivals_fact
SELECT residence_country_code, arrivals FROM (
  SELECT residence_country_code, COUNT(*) AS arrivals, SUM(COUNT(*)) OVER () AS total
  FROM arrivals_fact GROUP BY residence_country_code
) WHERE residence_country_code IS NOT NULL AND arrivals >= 0.01 * total
