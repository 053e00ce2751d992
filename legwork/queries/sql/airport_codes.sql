-- uses: clean_flights
SELECT airport_code, (row_number() OVER (ORDER BY airport_code))::INT AS position
FROM (SELECT Origin AS airport_code FROM clean_flights UNION SELECT Dest FROM clean_flights)
