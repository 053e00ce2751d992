-- uses: named_carriers
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY rate DESC, airline) AS place, count(*) OVER () AS carriers
    FROM named_carriers
), listed AS (
    SELECT *, unnest(['all', 'top', 'bottom']) AS mode,
           unnest([place, place, carriers + 1 - place])::INT AS rank
    FROM ordered
)
SELECT mode, rank, airline, airline_name, on_time_rate_pct,
       (rate >= 80)::INT + (rate >= 85)::INT AS on_time_band
FROM listed
WHERE mode = 'all' OR rank <= 10
