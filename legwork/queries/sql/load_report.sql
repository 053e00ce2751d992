-- uses: carrier_report
SELECT 'carriers' AS name,
       (row_number() OVER (ORDER BY on_time_rate_pct DESC, airline))::INT AS position, *
FROM carrier_report
