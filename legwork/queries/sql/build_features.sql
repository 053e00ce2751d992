-- uses: flights_with_weather, route_history, carrier_history, origin_history
WITH legs AS (
    SELECT *,
           (row_number() OVER day)::INT AS flight_leg,
           lag(ArrDelay) OVER day AS prev_arr_delay,
           lag(Origin) OVER day AS prev_origin,
           lag(Dest) OVER day AS prev_dest,
           sum(ArrDelay) OVER (day ROWS UNBOUNDED PRECEDING) AS cumulative_delay,
           greatest(prev_arr_delay, 0) AS inherited_delay,
           prev_arr_delay - ArrDelay AS delay_recovery
    FROM flights_with_weather
    WHERE Tail_Number IS NOT NULL
    WINDOW day AS (
        PARTITION BY Tail_Number, FlightDate
        ORDER BY CRSDepTime, Flight_Number_Reporting_Airline NULLS FIRST, Origin, Dest, ArrDelay,
                 Reporting_Airline, OriginCityName NULLS FIRST, DestCityName NULLS FIRST,
                 DepTime NULLS FIRST, DepDelay, CRSArrTime NULLS FIRST, ArrTime NULLS FIRST,
                 CancellationCode NULLS FIRST, Distance NULLS FIRST, CarrierDelay NULLS FIRST,
                 WeatherDelay NULLS FIRST, NASDelay NULLS FIRST, SecurityDelay NULLS FIRST,
                 LateAircraftDelay NULLS FIRST
    )
    UNION ALL BY NAME
    SELECT * FROM flights_with_weather WHERE Tail_Number IS NULL
)
SELECT *
FROM legs
LEFT JOIN route_history USING (Origin, Dest)
LEFT JOIN carrier_history USING (Reporting_Airline)
LEFT JOIN origin_history USING (Origin)
