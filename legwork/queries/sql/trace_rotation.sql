-- uses: build_features
SELECT Tail_Number, FlightDate, flight_leg, Origin, Dest, CRSDepTime, DepDelay, ArrDelay,
       prev_arr_delay, inherited_delay, cumulative_delay, delay_recovery
FROM build_features
SEMI JOIN (
    SELECT Tail_Number, FlightDate FROM build_features WHERE flight_leg = 4 ORDER BY ALL LIMIT 1
) USING (Tail_Number, FlightDate)
