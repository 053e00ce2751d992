-- uses: route_report
SELECT upper(r.Origin) AS Origin, upper(r.Dest) AS Dest,
       first(avg_distance_miles ORDER BY total_flights DESC, route) AS Distance
FROM route_report AS r
WHERE avg_distance_miles IS NOT NULL
GROUP BY 1, 2
