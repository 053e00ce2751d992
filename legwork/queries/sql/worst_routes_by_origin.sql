-- uses: route_report
SELECT Origin,
       (row_number() OVER (PARTITION BY Origin ORDER BY avg_arr_delay_min DESC, Dest))::INT AS rank,
       Dest, total_flights, avg_arr_delay_min
FROM route_report
QUALIFY rank <= 10
