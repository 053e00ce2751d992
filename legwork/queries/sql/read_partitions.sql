-- uses: clean_flights, observations
SELECT 'flights_clean' AS table_name, FlightDate AS day, Origin AS airport_code, count(*)
    AS row_count
FROM clean_flights
WHERE Year = 2022
GROUP BY ALL
UNION ALL
SELECT 'weather_clean', obs_date, iata_code, count(*)
FROM observations
WHERE obs_date BETWEEN '2023-06-01' AND '2023-08-31'
GROUP BY ALL
