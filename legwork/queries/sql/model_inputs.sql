-- uses: build_features, impute_means, index_categories
WITH labelled AS (
    SELECT *, (SELECT map(list(column_name), list(fill_value)) FROM impute_means) AS fill,
           coalesce(sum(ArrDelay) OVER (PARTITION BY Tail_Number, FlightDate ORDER BY flight_leg
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS cumulative_delay_prior
    FROM build_features
    WHERE Year <= 2024
)
SELECT CASE Year WHEN 2024 THEN 'test' ELSE 'train' END AS split, Tail_Number, FlightDate,
       (ArrDelay > 15)::INT AS label_cls, ArrDelay AS label_reg,
       Month, DayOfWeek, DepHour, CRSDepTime, Distance, DepDelay, flight_leg,
       coalesce(prev_arr_delay, fill['prev_arr_delay']) AS prev_arr_delay,
       cumulative_delay_prior,
       coalesce(inherited_delay, fill['inherited_delay']) AS inherited_delay,
       coalesce(temperature, fill['temperature']) AS temperature,
       coalesce(dewpoint, fill['dewpoint']) AS dewpoint,
       coalesce(humidity, fill['humidity']) AS humidity,
       coalesce(wind_direction, fill['wind_direction']) AS wind_direction,
       coalesce(wind_speed, fill['wind_speed']) AS wind_speed,
       coalesce(visibility, fill['visibility']) AS visibility,
       coalesce(precipitation, fill['precipitation']) AS precipitation,
       has_weather_data, is_low_visibility, is_high_wind, has_precipitation, route_total_flights,
       coalesce(route_avg_delay, fill['route_avg_delay']) AS route_avg_delay,
       coalesce(route_on_time_rate, fill['route_on_time_rate']) AS route_on_time_rate,
       coalesce(carrier_avg_delay, fill['carrier_avg_delay']) AS carrier_avg_delay,
       coalesce(carrier_on_time_rate, fill['carrier_on_time_rate']) AS carrier_on_time_rate,
       coalesce(origin_avg_dep_delay, fill['origin_avg_dep_delay']) AS origin_avg_dep_delay,
       coalesce(origin_std_dep_delay, fill['origin_std_dep_delay']) AS origin_std_dep_delay,
       c.category_index AS Reporting_Airline_idx,
       o.category_index AS Origin_idx,
       d.category_index AS Dest_idx
FROM labelled
JOIN index_categories AS c ON c.column_name = 'Reporting_Airline' AND c.value = Reporting_Airline
JOIN index_categories AS o ON o.column_name = 'Origin' AND o.value = Origin
JOIN index_categories AS d ON d.column_name = 'Dest' AND d.value = Dest
WHERE Distance + flight_leg + is_low_visibility + is_high_wind + has_precipitation
      + route_total_flights IS NOT NULL
