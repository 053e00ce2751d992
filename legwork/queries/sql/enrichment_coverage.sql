-- uses: clean_weather, flights_with_weather
WITH checks (check_name, total_rows, matched_rows) AS (
    SELECT 'airport_name', count(*), count(airport_name) FROM clean_weather
    UNION ALL
    SELECT 'weather_all', count(*), count(temperature) FROM flights_with_weather
    UNION ALL
    SELECT 'weather_hubs', count(*), count(temperature)
    FROM flights_with_weather SEMI JOIN hub_zones ON Origin = origin_iata
    UNION ALL
    SELECT 'rotation', count(*), count(Tail_Number) FROM flights_with_weather
)
SELECT *,
       round((100 * matched_rows / nullif(total_rows, 0))::DECIMAL(30, 9), 1)::DOUBLE AS matched_pct
FROM checks
