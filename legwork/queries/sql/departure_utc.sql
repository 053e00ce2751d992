-- uses: departures
SELECT FlightDate, Reporting_Airline, Tail_Number, Flight_Number_Reporting_Airline, Origin, Dest,
       CRSDepTime, origin_tz, dep_utc_ts, dep_utc_date, dep_utc_hour
FROM departures
