-- uses: clean_flights
SELECT Origin, Dest, count(*) AS route_total_flights, avg(ArrDelay) AS route_avg_delay,
       avg((ArrDelay <= 15)::INT) AS route_on_time_rate
FROM clean_flights
WHERE Year <= 2023
GROUP BY ALL
