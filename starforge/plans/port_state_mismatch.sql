-- uses: arrivals_fact
SELECT f.us_airport_code, p.state AS port_state, f.us_state_code AS destination_state,
       COUNT(*) AS arrivals
FROM arrivals_fact f JOIN port_codes p ON f.us_airport_code = p.code
WHERE f.us_state_code IS NOT NULL AND p.state IS NOT NULL AND p.state <> f.us_state_code
GROUP BY 1, 2, 3
