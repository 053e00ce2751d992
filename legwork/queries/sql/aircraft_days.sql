-- uses: rotation_features
SELECT Tail_Number, FlightDate, max(flight_leg) AS legs,
       arg_min(Origin, flight_leg) AS first_origin, arg_max(Dest, flight_leg) AS last_dest,
       arg_max(ArrDelay, flight_leg) AS last_arr_delay,
       sum(ArrDelay) AS cumulative_delay, sum(inherited_delay) AS inherited_total
FROM rotation_features
WHERE Tail_Number IS NOT NULL
GROUP BY ALL
