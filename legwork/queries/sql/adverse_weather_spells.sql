-- uses: observations
WITH adverse AS (
    SELECT iata_code, obs_time, vsby, sknt,
           obs_time - lag(obs_time) OVER (PARTITION BY iata_code ORDER BY obs_time) AS pause
    FROM observations
    WHERE vsby < 3 OR sknt > 25 OR regexp_matches(wxcodes, 'RA|SN|TS|DZ|FZ|GR|GS')
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 90 MINUTE)
               OVER (PARTITION BY iata_code ORDER BY obs_time) AS spell
    FROM adverse
)
SELECT iata_code, min(obs_time) AS spell_start, max(obs_time) AS spell_end,
       count(*) AS observations, min(vsby) AS min_visibility, max(sknt) AS max_wind
FROM numbered
GROUP BY iata_code, spell
