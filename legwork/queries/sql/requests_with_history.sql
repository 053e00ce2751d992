-- uses: prepare_requests, route_history, carrier_history, origin_history
SELECT * REPLACE (route_total_flights::DOUBLE AS route_total_flights)
FROM (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(route|carrier|origin)_'))
    FROM prepare_requests
)
LEFT JOIN route_history USING (Origin, Dest)
LEFT JOIN carrier_history USING (Reporting_Airline)
LEFT JOIN origin_history USING (Origin)
