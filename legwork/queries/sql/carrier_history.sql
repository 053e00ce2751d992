-- uses: clean_flights
SELECT Reporting_Airline, avg(ArrDelay) AS carrier_avg_delay,
       avg((ArrDelay <= 15)::INT) AS carrier_on_time_rate
FROM clean_flights
WHERE Year <= 2023
GROUP BY ALL
