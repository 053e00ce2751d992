-- uses: hourly_weather, departure_utc
WITH hours AS (
    SELECT iata_code, obs_date + to_hours(obs_hour + 1) AS gap_start,
           lead(obs_date + to_hours(obs_hour))
               OVER (PARTITION BY iata_code ORDER BY obs_date, obs_hour) AS gap_end
    FROM hourly_weather
)
SELECT iata_code, gap_start, date_diff('hour', gap_start, gap_end) AS missing_hours,
       count(dep_utc_ts) AS departures
FROM hours
LEFT JOIN departure_utc ON Origin = iata_code AND dep_utc_ts >= gap_start AND dep_utc_ts < gap_end
WHERE gap_end > gap_start
GROUP BY ALL
