-- uses: rotation_features
WITH legs AS (
    SELECT *, max(flight_leg) OVER (PARTITION BY Tail_Number, FlightDate) AS last_leg
    FROM rotation_features
    WHERE Tail_Number IS NOT NULL
), late AS (
    SELECT *,
           flight_leg - row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY flight_leg)
               AS chain
    FROM legs
    WHERE ArrDelay > 15
)
SELECT Tail_Number, FlightDate, min(flight_leg) AS first_leg, count(*)::INT AS legs,
       arg_min(Origin, flight_leg) AS root_airport, arg_max(Dest, flight_leg) AS end_airport,
       arg_min(ArrDelay, flight_leg) AS root_delay_min,
       list_sum(list(ArrDelay ORDER BY flight_leg)[2:]) AS knock_on_min,
       max(flight_leg) < max(last_leg) AS recovered
FROM late
GROUP BY Tail_Number, FlightDate, chain
HAVING count(*) >= 2
