SELECT nullif(station, '') AS iata_code,
       CASE WHEN regexp_full_match(valid, '\d{4}(/\d\d?/|-\d\d?-)\d\d? \d\d?:\d\d(:\d\d)?')
             AND valid >= '0001'
            THEN try_strptime(replace(valid, '/', '-'), ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
       END AS obs_time,
       list_filter(
           [try_cast(regexp_extract(
               regexp_replace(COLUMNS('^(tmpf|dwpf|relh|drct|sknt|p01i|vsby)$'), '^T$', '0'),
               '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DOUBLE)],
           lambda x: isfinite(x))[1] AS "\0",
       CASE WHEN wxcodes NOT IN ('', 'M', '#NAME?', '#NAME!') THEN wxcodes END AS wxcodes
FROM raw_weather
