-- uses: clean_flights
SELECT Reporting_Airline AS airline,
       count(*) AS total_flights,
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_arr_delay_min,
       round(avg(DepDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_dep_delay_min,
       round(avg(100 * (ArrDelay <= 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS on_time_rate_pct,
       round(avg(CarrierDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_carrier_delay,
       round(avg(WeatherDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_weather_delay,
       round(avg(NASDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_nas_delay,
       round(avg(SecurityDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_security_delay,
       round(avg(LateAircraftDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_late_aircraft_delay
FROM clean_flights
GROUP BY ALL
