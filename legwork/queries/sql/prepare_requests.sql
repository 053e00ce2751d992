-- uses: request_fields, validate_requests, route_distances
WITH received AS (
    SELECT DISTINCT request_id, endpoint, reporting_airline AS carrier, is_valid
    FROM score_requests JOIN validate_requests USING (request_id)
), fields AS (
    SELECT request_id, map(list(field), list(number)) AS sent,
           upper(max(text) FILTER (field = 'origin')) AS Origin,
           upper(max(text) FILTER (field = 'dest')) AS Dest
    FROM request_fields
    GROUP BY request_id
), accepted AS (
    SELECT request_id, carrier AS Reporting_Airline, Origin, Dest,
           sent['month']::INT AS Month,
           sent['dayofweek']::INT AS DayOfWeek,
           sent['dephour']::INT AS DepHour,
           try_cast(coalesce(sent['crsdeptime'], sent['dephour'] * 100) AS INT) AS CRSDepTime,
           Distance,
           CASE WHEN endpoint = 'post' THEN coalesce(sent['depdelay'], 0) END AS DepDelay,
           coalesce(sent['flight_leg'], 1)::INT AS flight_leg,
           coalesce(sent['prev_arr_delay'], 0) AS prev_arr_delay,
           coalesce(sent['cumulative_delay_prior'], 0) AS cumulative_delay_prior,
           coalesce(sent['inherited_delay'], 0) AS inherited_delay,
           sent['temperature'] AS temperature,
           sent['dewpoint'] AS dewpoint,
           sent['humidity'] AS humidity,
           sent['wind_direction'] AS wind_direction,
           sent['wind_speed'] AS wind_speed,
           sent['visibility'] AS visibility,
           sent['precipitation'] AS precipitation,
           coalesce(sent['has_weather_data'], 0)::INT AS has_weather_data,
           coalesce(sent['is_low_visibility'], 0)::INT AS is_low_visibility,
           coalesce(sent['is_high_wind'], 0)::INT AS is_high_wind,
           coalesce(sent['has_precipitation'], 0)::INT AS has_precipitation,
           coalesce(sent['route_total_flights'], 0) AS route_total_flights,
           coalesce(sent['route_avg_delay'], 0) AS route_avg_delay,
           coalesce(sent['route_on_time_rate'], 0) AS route_on_time_rate,
           coalesce(sent['carrier_avg_delay'], 0) AS carrier_avg_delay,
           coalesce(sent['carrier_on_time_rate'], 0) AS carrier_on_time_rate,
           coalesce(sent['origin_avg_dep_delay'], 0) AS origin_avg_dep_delay,
           coalesce(sent['origin_std_dep_delay'], 0) AS origin_std_dep_delay
    FROM received JOIN fields USING (request_id) JOIN route_distances USING (Origin, Dest)
    WHERE is_valid
)
SELECT request_id, endpoint,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN Distance IS NULL THEN 'unknown_route' ELSE 'ok' END AS status,
       accepted.* EXCLUDE (request_id)
FROM received LEFT JOIN accepted USING (request_id)
