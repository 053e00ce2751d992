-- uses: temporal_profile
SELECT bucket AS dep_hour, total_flights, avg_arr_delay_min, avg_dep_delay_min
FROM temporal_profile
WHERE section = 'by_hour' AND bucket < 24
