-- uses: clean_flights
SELECT Origin, avg(DepDelay) AS origin_avg_dep_delay, stddev_samp(DepDelay) AS origin_std_dep_delay
FROM clean_flights
WHERE Year <= 2023
GROUP BY ALL
