-- uses: airport_report, route_report
WITH numbered (report, position, item, sort_value) AS (
    SELECT 'airports', row_number() OVER (ORDER BY avg_dep_delay_min DESC, airport_code),
           airport_code, avg_dep_delay_min
    FROM airport_report
    UNION ALL
    SELECT 'routes', row_number()
        OVER (ORDER BY total_flights DESC, Origin, Dest), route, total_flights
    FROM route_report
)
SELECT report, position, (position + 19) // 20 AS page,
       ((position - 1) % 20 + 1)::INT AS row_on_page, item, sort_value
FROM numbered
