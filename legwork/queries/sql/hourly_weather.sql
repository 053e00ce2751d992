-- uses: observations
SELECT iata_code, obs_date, obs_hour,
       favg(tmpf) AS temperature, favg(dwpf) AS dewpoint, favg(relh) AS humidity,
       favg(drct) AS wind_direction, favg(sknt) AS wind_speed, favg(vsby) AS visibility,
       favg(p01i) AS precipitation,
       coalesce(string_agg(DISTINCT wxcodes, ',' ORDER BY wxcodes), '') AS weather_codes
FROM observations
GROUP BY ALL
