-- uses: route_report
WITH terms AS (
    SELECT coalesce(term, '') AS term, count(*) AS lookups
    FROM dashboard_lookups
    WHERE kind = 'route_search'
    GROUP BY 1
), needles AS (
    SELECT *, upper(regexp_replace(term, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS needle FROM terms
)
SELECT term, Origin, Dest, total_flights, on_time_rate_pct, lookups
FROM needles JOIN route_report ON needle IN (Origin, Dest) OR contains(route, needle)
