-- uses: build_features
SELECT column_name, coalesce(avg(value) FILTER (Year <= 2023), 0) AS fill_value,
       count(*) FILTER (value IS NULL AND Year <= 2023) AS train_filled,
       count(*) FILTER (value IS NULL AND Year = 2024) AS test_filled
FROM build_features UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        prev_arr_delay, inherited_delay, delay_recovery, temperature, dewpoint, humidity,
        wind_direction, wind_speed, visibility, precipitation, route_avg_delay, route_on_time_rate,
        carrier_avg_delay, carrier_on_time_rate, origin_avg_dep_delay, origin_std_dep_delay
    )
)
GROUP BY ALL
