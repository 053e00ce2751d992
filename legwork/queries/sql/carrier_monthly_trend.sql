-- uses: clean_flights
WITH months AS (
    SELECT Reporting_Airline AS airline, Year, Month, count(*) AS flights,
           count(*) FILTER (ArrDelay <= 15) AS on_time,
           round(avg(100 * (ArrDelay <= 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS on_time_rate_pct
    FROM clean_flights
    GROUP BY ALL
)
SELECT airline, Year, Month, flights, on_time_rate_pct,
       (SELECT round((100 * sum(past.on_time) / sum(past.flights))::DECIMAL(30, 9), 2)::DOUBLE
        FROM months AS past
        WHERE past.airline = now.airline
          AND (now.Year - past.Year) * 12 + now.Month - past.Month BETWEEN 0 AND 11)
           AS trailing_12m_pct,
       (SELECT past.on_time_rate_pct
        FROM months AS past
        WHERE past.airline = now.airline AND past.Year = now.Year - 1 AND past.Month = now.Month)
           AS prior_year_pct,
       (row_number() OVER (PARTITION BY Year, Month ORDER BY on_time_rate_pct DESC, airline))::INT
           AS rank
FROM months AS now
