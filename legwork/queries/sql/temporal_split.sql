-- uses: build_features
SELECT CASE WHEN Year <= 2023 THEN 'train' WHEN Year = 2024 THEN 'test' ELSE 'unused' END AS split,
       count(*) AS flights, count(*) FILTER (ArrDelay > 15) AS late_flights,
       avg(ArrDelay) AS mean_label_reg,
       count(Distance + flight_leg + is_low_visibility + is_high_wind + has_precipitation
             + route_total_flights) AS complete_rows
FROM build_features
GROUP BY ALL
