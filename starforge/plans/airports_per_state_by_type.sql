-- uses: clean_airports
SELECT us_state_code, type, COUNT(*) AS airports FROM clean_airports GROUP BY 1, 2
