-- uses: clean_flights, observations, typed_weather
WITH counts (dataset, column_name, total_rows, filled) AS (
    SELECT 'flights_clean',
           unnest(['DepDelay', 'ArrDelay', 'CarrierDelay', 'WeatherDelay', 'NASDelay',
                   'SecurityDelay', 'LateAircraftDelay']),
           count(*),
           unnest([count(DepDelay), count(ArrDelay), count(CarrierDelay), count(WeatherDelay),
                   count(NASDelay), count(SecurityDelay), count(LateAircraftDelay)])
    FROM clean_flights
    UNION ALL
    SELECT 'weather_clean',
           unnest(['tmpf', 'dwpf', 'relh', 'drct', 'sknt', 'p01i', 'vsby', 'wxcodes']),
           count(*),
           unnest([count(tmpf), count(dwpf), count(relh), count(drct), count(sknt), count(p01i),
                   count(vsby), count(wxcodes)])
    FROM observations
    UNION ALL
    SELECT 'weather_raw', 'obs_time', count(*), count(obs_time) FROM typed_weather
)
SELECT dataset, column_name, total_rows, total_rows - filled AS null_rows,
       CASE column_name
           WHEN 'obs_time'
               THEN round((100 * null_rows / nullif(total_rows, 0))::DECIMAL(30, 9), 2)::DOUBLE
           ELSE round((100 * null_rows / nullif(total_rows, 0))::DECIMAL(30, 9), 1)::DOUBLE
       END AS null_pct
FROM counts
