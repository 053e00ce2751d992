-- uses: airport_report
SELECT (row_number() OVER (ORDER BY avg_arr_delay_min DESC, airport_code))::INT AS rank,
       airport_code AS Origin, avg_arr_delay_min
FROM airport_report
QUALIFY rank <= 20
