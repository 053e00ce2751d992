-- uses: typed_flights, clean_flights, observations
WITH steps (dataset, step_no, step, rows_left) AS (
    SELECT 'flights', 0, 'raw', count(*) FROM raw_flights
    UNION ALL
    SELECT 'flights', 1, 'completed', count(*)
    FROM typed_flights WHERE Cancelled = 0 AND Diverted = 0
    UNION ALL
    SELECT 'flights', 2, 'required_values', count(*) FROM clean_flights
    UNION ALL
    SELECT 'weather', 0, 'raw', count(*) FROM raw_weather
    UNION ALL
    SELECT 'weather', 1, 'valid', count(*) FROM observations
)
SELECT *,
       coalesce(lag(rows_left) OVER (PARTITION BY dataset ORDER BY step_no) - rows_left, 0)
           AS rows_removed
FROM steps
