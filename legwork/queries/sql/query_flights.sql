-- uses: build_features
SELECT Year, count(*) AS total_flights,
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_arr_delay_min,
       round(avg(100 * (ArrDelay <= 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS on_time_rate_pct,
       round(avg(100 * (has_weather_data = 1)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS weather_pct,
       round(avg(inherited_delay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_inherited_min
FROM build_features
GROUP BY ALL
