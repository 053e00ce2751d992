-- uses: typed_weather
SELECT *, obs_time::DATE AS obs_date, hour(obs_time)::INT AS obs_hour
FROM typed_weather
WHERE iata_code IS NOT NULL AND year(obs_time) BETWEEN 2019 AND 2024
