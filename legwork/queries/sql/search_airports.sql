-- uses: airport_report
WITH terms AS (
    SELECT coalesce(term, '') AS term, count(*) AS lookups
    FROM dashboard_lookups
    WHERE kind = 'airport_search'
    GROUP BY 1
)
SELECT term, airport_code, city, total_departures, lookups
FROM terms
JOIN airport_report
  ON contains(lower(airport_code), lower(term)) OR contains(lower(city), lower(term))
