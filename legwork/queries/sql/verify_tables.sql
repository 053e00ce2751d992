-- uses: clean_flights, observations
SELECT unnest(['flights_clean', 'flights_with_weather', 'features']) AS table_name,
       count(*) AS row_count, unnest([27, 43, 57]) AS column_count,
       count(DISTINCT (Year, Month))::INT AS month_count,
       min(FlightDate) AS first_date, max(FlightDate) AS last_date
FROM clean_flights
UNION ALL
SELECT 'weather_clean', count(*), 17, count(DISTINCT date_trunc('month', obs_date))::INT,
       min(obs_date), max(obs_date)
FROM observations
