-- uses: clean_flights, route_history
WITH errors AS (
    SELECT unnest(['dep_delay', 'route_mean']) AS baseline, ArrDelay,
           ArrDelay - unnest([
               DepDelay,
               coalesce(route_avg_delay, (SELECT avg(ArrDelay)
               FROM clean_flights WHERE Year <= 2023), 0)
           ]) AS error
    FROM clean_flights LEFT JOIN route_history USING (Origin, Dest)
    WHERE Year = 2024
)
SELECT baseline, count(error) AS flights,
       round(sqrt(avg(error * error))::DECIMAL(30, 9), 2)::DOUBLE AS rmse,
       round(avg(abs(error))::DECIMAL(30, 9), 2)::DOUBLE AS mae,
       round((1 - avg(error * error) / nullif(var_pop(ArrDelay), 0))::DECIMAL(30, 9), 4)::DOUBLE
           AS r2
FROM (VALUES ('dep_delay'), ('route_mean')) AS baselines (baseline)
LEFT JOIN errors USING (baseline)
GROUP BY baseline
