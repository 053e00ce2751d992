-- uses: rotation_features
SELECT Reporting_Airline AS airline, year(FlightDate)::INT AS Year, count(*) AS flights,
       count(*) - count(Tail_Number) AS without_tail,
       count(*)
           - count(DISTINCT (FlightDate, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime))
           AS repeated_reports,
       count(prev_dest) AS linked_legs,
       count(*) FILTER (prev_dest <> Origin) AS broken_links
FROM rotation_features
GROUP BY ALL
