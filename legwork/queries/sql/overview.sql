-- uses: clean_flights
SELECT count(*) AS total_flights,
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_arr_delay_min,
       round(avg(DepDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_dep_delay_min,
       round(avg(100 * (ArrDelay <= 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS on_time_rate_pct,
       round(avg(100 * (Cancelled = 1)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS cancellation_rate_pct,
       round(avg(100 * (Diverted = 1)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS diversion_rate_pct
FROM clean_flights
