-- uses: departure_utc, observations
WITH readings AS (
    SELECT iata_code, obs_time,
           {'obs_time': obs_time, 'temperature': avg(tmpf), 'wind_speed': avg(sknt),
            'visibility': avg(vsby)} AS reading
    FROM observations
    GROUP BY iata_code, obs_time
)
SELECT d.* EXCLUDE (origin_tz, dep_utc_date, dep_utc_hour),
       unnest(CASE WHEN r.obs_time >= dep_utc_ts - INTERVAL 120 MINUTE THEN reading END)
FROM departure_utc AS d
ASOF LEFT JOIN readings AS r ON Origin = iata_code AND dep_utc_ts >= r.obs_time
WHERE dep_utc_ts IS NOT NULL
