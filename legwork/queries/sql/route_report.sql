-- uses: clean_flights
SELECT Origin, Dest, Origin || '-' || Dest AS route,
       count(*) AS total_flights,
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_arr_delay_min,
       round(avg(DepDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_dep_delay_min,
       round(avg(100 * (ArrDelay <= 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS on_time_rate_pct,
       round(avg(Distance)::DECIMAL(30, 9), 1)::DOUBLE AS avg_distance_miles
FROM clean_flights
GROUP BY ALL
