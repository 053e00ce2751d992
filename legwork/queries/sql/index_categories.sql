-- uses: clean_flights
WITH counts AS (
    SELECT column_name, value, count(*) FILTER (Year <= 2023) AS train_rows
    FROM clean_flights UNPIVOT (value FOR column_name IN (Reporting_Airline, Origin, Dest))
    WHERE Year <= 2024
    GROUP BY ALL
)
SELECT *,
       least(row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, value) - 1,
             count(*) FILTER (train_rows > 0) OVER (PARTITION BY column_name))::INT
                 AS category_index
FROM counts
