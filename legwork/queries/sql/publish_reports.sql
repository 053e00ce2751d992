-- uses: overview, carrier_report, airport_report, temporal_profile, cause_attribution
-- uses: propagation_report, route_report, top_delayed_origins
WITH entries AS (
    SELECT 'overview' AS report, 'rows' AS section, 'ALL' AS item, 0 AS sort_key, to_json(r) AS body
    FROM overview AS r
    UNION ALL
    SELECT 'carriers', 'rows', airline, -on_time_rate_pct, to_json(r) FROM carrier_report AS r
    UNION ALL
    SELECT 'airports', 'rows', airport_code, -avg_dep_delay_min, to_json(r) FROM airport_report AS r
    UNION ALL
    SELECT 'temporal', section, bucket::VARCHAR, bucket, to_json(r) FROM temporal_profile AS r
    UNION ALL
    SELECT 'attribution', 'causes', cause, rank, to_json(r) FROM cause_attribution AS r
    UNION ALL
    SELECT 'ripple', section, airline, -propagation_rate_pct, to_json(r)
    FROM propagation_report AS r
    UNION ALL
    SELECT 'routes', 'rows', route, -total_flights, to_json(r) FROM route_report AS r
    UNION ALL
    SELECT 'top_origins', 'rows', Origin, rank, to_json(r) FROM top_delayed_origins AS r
), members AS (
    SELECT *, row_number() OVER (PARTITION BY report, section ORDER BY sort_key, item) AS position,
           unnest(json_keys(body)) AS measure
    FROM entries
)
SELECT report, section, position, item, measure, (body ->> measure)::DOUBLE AS value
FROM members
WHERE regexp_matches(measure, '^(total|avg)_|_(pct|flights)$')
