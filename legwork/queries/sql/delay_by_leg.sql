-- uses: rotation_features
SELECT Reporting_Airline AS airline, flight_leg, count(*) AS flights,
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_arr_delay_min,
       round(avg(inherited_delay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_inherited_min,
       round(avg(cumulative_delay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_cumulative_min,
       round(avg(delay_recovery)::DECIMAL(30, 9), 2)::DOUBLE AS avg_recovery_min,
       count(*) FILTER (prev_arr_delay > 15) AS after_late_flights,
       round((avg(100 * (ArrDelay > 15)::INT)
           FILTER (prev_arr_delay > 15))::DECIMAL(30, 9), 2)::DOUBLE
           AS still_late_pct
FROM rotation_features
WHERE Tail_Number IS NOT NULL
GROUP BY ALL
