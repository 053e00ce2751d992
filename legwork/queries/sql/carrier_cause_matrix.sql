-- uses: named_carriers
SELECT airline, airline_name,
       (row_number() OVER (ORDER BY cause_minutes DESC, airline))::INT AS carrier_rank,
       unnest(['Carrier', 'Late Aircraft', 'NAS', 'Weather', 'Security']) AS cause,
       round(coalesce(unnest([avg_carrier_delay, avg_late_aircraft_delay, avg_nas_delay,
                              avg_weather_delay,
                              avg_security_delay]), 0)::DECIMAL(30, 2), 1)::DOUBLE
           AS minutes
FROM named_carriers
