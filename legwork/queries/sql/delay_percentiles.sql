-- uses: clean_flights
WITH scoped AS (
    SELECT unnest(['all', 'carrier', 'origin']) AS scope,
           unnest(['ALL', Reporting_Airline, Origin]) AS item, ArrDelay
    FROM clean_flights
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY scope, item) AS flights,
           100 * row_number() OVER (PARTITION BY scope, item ORDER BY ArrDelay) AS reached
    FROM scoped
)
SELECT scope, item, flights,
       min(ArrDelay) FILTER (reached >= 50 * flights) AS p50,
       min(ArrDelay) FILTER (reached >= 90 * flights) AS p90,
       min(ArrDelay) FILTER (reached >= 99 * flights) AS p99
FROM ranked
GROUP BY ALL
