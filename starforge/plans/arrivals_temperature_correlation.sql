-- uses: arrivals_by_destination_temperature
SELECT COUNT(*) AS ports,
       CASE WHEN COUNT(*) < 2 OR stddev_samp(arrivals) = 0 OR stddev_samp(avg_temp_cels) = 0
            THEN NULL ELSE corr(arrivals, avg_temp_cels) END AS pearson_r
FROM arrivals_by_destination_temperature
