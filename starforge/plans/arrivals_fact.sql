-- uses: clean_arrivals
SELECT *, CAST(date_diff('day', arrival_date, allowed_stay_date) AS INTEGER) AS stay_days
FROM clean_arrivals
