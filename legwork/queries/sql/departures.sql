-- uses: clean_flights
WITH scheduled AS (
    SELECT clean_flights.*, origin_tz,
           CASE WHEN origin_tz IN (SELECT name FROM pg_timezone_names()) THEN origin_tz END AS zone,
           CASE WHEN CRSDepTime >= 0 AND CRSDepTime % 100 < 60
                THEN FlightDate + to_minutes(least(DepHour, 24) * 60 + CRSDepTime % 100)
           END AS wall_clock
    FROM clean_flights LEFT JOIN hub_zones ON Origin = origin_iata
), converted AS (
    SELECT *, timezone('UTC', timezone(zone, wall_clock)) AS later FROM scheduled
), resolved AS (
    -- DuckDB takes the second occurrence of a repeated hour; the first one is wanted.
    SELECT * EXCLUDE (zone, wall_clock, later),
           CASE WHEN timezone(zone, timezone('UTC', later - INTERVAL 1 HOUR)) = wall_clock
                THEN later - INTERVAL 1 HOUR ELSE later END AS dep_utc_ts
    FROM converted
)
SELECT *, dep_utc_ts::DATE AS dep_utc_date, hour(dep_utc_ts)::INT AS dep_utc_hour FROM resolved
