-- uses: route_report
WITH asked AS (
    SELECT lookup_id,
           upper(regexp_replace(coalesce(origin, ''), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'))
               AS first_code,
           upper(regexp_replace(coalesce(dest, ''), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'))
               AS second_code
    FROM dashboard_lookups
    WHERE kind = 'route'
)
SELECT lookup_id,
       CASE WHEN '' IN (first_code, second_code) THEN 'blank'
            WHEN first_code = second_code THEN 'same_airport'
            WHEN route IS NULL THEN 'not_found'
            ELSE 'found' END AS status,
       route_report.* EXCLUDE (Origin, Dest)
FROM asked
LEFT JOIN route_report ON Origin = first_code AND Dest = second_code AND Origin <> Dest
