-- uses: temporal_profile
SELECT bucket AS Month, total_flights, avg_arr_delay_min, on_time_rate_pct
FROM temporal_profile
WHERE section = 'by_month'
