-- uses: clean_flights
SELECT FlightDate, Reporting_Airline, Tail_Number, Flight_Number_Reporting_Airline, Origin, Dest,
       CRSDepTime, ArrDelay,
       (row_number() OVER day)::INT AS flight_leg,
       lag(ArrDelay) OVER day AS prev_arr_delay,
       lag(Origin) OVER day AS prev_origin,
       lag(Dest) OVER day AS prev_dest,
       sum(ArrDelay) OVER (day ROWS UNBOUNDED PRECEDING) AS cumulative_delay,
       greatest(prev_arr_delay, 0) AS inherited_delay,
       prev_arr_delay - ArrDelay AS delay_recovery,
       coalesce(sum(ArrDelay) OVER (day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS cumulative_delay_prior
FROM clean_flights
WHERE Tail_Number IS NOT NULL
WINDOW day AS (
    PARTITION BY Tail_Number, FlightDate
    ORDER BY CRSDepTime, Flight_Number_Reporting_Airline NULLS FIRST, Origin, Dest, ArrDelay,
             Reporting_Airline
)
UNION ALL BY NAME
SELECT FlightDate, Reporting_Airline, Tail_Number, Flight_Number_Reporting_Airline, Origin, Dest,
       CRSDepTime, ArrDelay, 0 AS cumulative_delay_prior
FROM clean_flights
WHERE Tail_Number IS NULL
