-- uses: typed_flights
SELECT *,
       year(FlightDate)::INT AS Year,
       month(FlightDate)::INT AS Month,
       (dayofweek(FlightDate) + 1)::INT AS DayOfWeek,
       trunc(CRSDepTime / 100)::INT AS DepHour
FROM typed_flights
WHERE Cancelled = 0 AND Diverted = 0
  AND FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL
  AND Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL
  AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL
