-- uses: observations, read_airport_dim
SELECT *, year(obs_time)::INT AS Year, month(obs_time)::INT AS Month
FROM observations LEFT JOIN read_airport_dim USING (iata_code)
