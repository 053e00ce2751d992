-- uses: flights_with_weather
WITH flags AS (
    SELECT Origin, DepDelay, ArrDelay, WeatherDelay,
           unnest(['is_low_visibility', 'is_high_wind', 'has_precipitation']) AS factor,
           unnest([is_low_visibility, is_high_wind, has_precipitation]) AS flag
    FROM flights_with_weather
    WHERE origin_tz IS NOT NULL
)
SELECT Origin, factor, CASE flag WHEN 1 THEN 'yes' WHEN 0 THEN 'no' ELSE 'unknown' END AS state,
       count(*) AS flights,
       round(avg(DepDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_dep_delay_min,
       round(avg(100 * (ArrDelay > 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS late_rate_pct,
       round(avg(coalesce(WeatherDelay, 0))::DECIMAL(30, 9), 2)::DOUBLE AS avg_weather_min
FROM flags
GROUP BY ALL
