-- uses: clean_flights, observations, flights_with_weather
WITH seen (subject, value) AS (
    SELECT 'carrier', Reporting_Airline FROM clean_flights
    UNION ALL
    SELECT 'station', iata_code FROM observations
    UNION ALL
    SELECT 'has_weather_data', has_weather_data::VARCHAR FROM flights_with_weather
)
SELECT subject, value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, value))::INT AS rank
FROM seen
GROUP BY subject, value
QUALIFY subject <> 'carrier' OR rank <= 10
