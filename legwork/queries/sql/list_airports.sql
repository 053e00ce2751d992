-- uses: airport_report, read_airport_coords
SELECT listing,
       (row_number() OVER (PARTITION BY listing ORDER BY avg_dep_delay_min DESC, airport_code))::INT
           AS position,
       airport_report.*, lat, lon
FROM airport_report
JOIN (VALUES ('default', 10000, 50), ('dashboard', 0, 500)) AS calls (listing, min_flights, size)
  ON total_departures >= min_flights
LEFT JOIN read_airport_coords USING (airport_code)
QUALIFY position <= size
