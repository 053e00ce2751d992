-- uses: carrier_report
SELECT carrier_report.*, coalesce(nullif(name, ''), airline) AS airline_name,
       on_time_rate_pct::DECIMAL(30, 2) AS rate,
       coalesce(list_sum([avg_carrier_delay, avg_weather_delay, avg_nas_delay, avg_security_delay,
                          avg_late_aircraft_delay]::DECIMAL(30, 2)[]), 0) AS cause_minutes
FROM carrier_report LEFT JOIN carrier_names ON airline = code
