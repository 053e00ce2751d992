-- uses: clean_flights
SELECT Origin AS airport_code,
       count(*) AS total_departures,
       round(avg(DepDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_dep_delay_min,
       round(avg(100 * (DepDelay > 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS dep_delay_rate_pct,
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_arr_delay_min,
       round(avg(100 * (ArrDelay > 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS arr_delay_rate_pct,
       min(OriginCityName) AS city
FROM clean_flights
GROUP BY ALL
