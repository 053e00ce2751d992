-- uses: airport_report
SELECT min_flights, (SELECT count(*) FROM airport_report) AS airports,
       count(airport_code) AS large_airports,
       coalesce(avg(avg_arr_delay_min), 0) AS avg_arr_delay_min
FROM (VALUES (10000), (100)) AS floors (min_flights)
LEFT JOIN airport_report ON total_departures >= min_flights
GROUP BY min_flights
