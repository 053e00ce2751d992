-- uses: typed_flights
SELECT Reporting_Airline AS airline, year(FlightDate)::INT AS Year,
       count(*) AS scheduled_flights,
       count(*) FILTER (Cancelled = 1) AS cancelled_flights,
       count(*) FILTER (Diverted = 1) AS diverted_flights,
       round((100 * cancelled_flights / count(*))::DECIMAL(30, 9), 2)::DOUBLE
           AS cancellation_rate_pct,
       round((100 * diverted_flights / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS diversion_rate_pct,
       count(*) FILTER (Cancelled = 1 AND CancellationCode = 'A') AS by_carrier,
       count(*) FILTER (Cancelled = 1 AND CancellationCode = 'B') AS by_weather,
       count(*) FILTER (Cancelled = 1 AND CancellationCode = 'C') AS by_nas,
       count(*) FILTER (Cancelled = 1 AND CancellationCode = 'D') AS by_security,
       count(*) FILTER (Cancelled = 1
           AND coalesce(CancellationCode, '') NOT IN ('A', 'B', 'C', 'D'))
           AS by_unknown
FROM typed_flights
WHERE FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL
GROUP BY 1, 2
