-- uses: airport_report
WITH measured AS (
    SELECT min_flights, airport_code,
           unnest(['avg_arr_delay_min', 'arr_delay_rate_pct', 'avg_dep_delay_min']) AS metric,
           unnest([avg_arr_delay_min, arr_delay_rate_pct, avg_dep_delay_min]) AS figure,
           unnest([8, 20, 8]) AS lower_cut, unnest([15, 30, 15]) AS upper_cut
    FROM airport_report
    JOIN (VALUES (10000), (100)) AS floors (min_flights) ON total_departures >= min_flights
)
SELECT min_flights, metric,
       (row_number()
           OVER (PARTITION BY min_flights, metric ORDER BY figure DESC, airport_code))::INT
           AS rank,
       airport_code, round(figure::DECIMAL(30, 9), 1)::DOUBLE AS value,
       (value >= lower_cut)::INT + (value >= upper_cut)::INT AS band
FROM measured
QUALIFY rank <= 5
