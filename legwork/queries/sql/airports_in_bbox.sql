-- uses: airport_report, read_airport_coords
SELECT (row_number() OVER (ORDER BY total_departures DESC, airport_code))::INT AS position,
       airport_code, city, lat, lon, total_departures, avg_arr_delay_min,
       len(list_filter([3, 8, 15], lambda cut: avg_arr_delay_min >= cut))::INT AS delay_band
FROM airport_report JOIN read_airport_coords USING (airport_code)
WHERE lon > -128 AND lon < -65 AND lat > 24 AND lat < 50
