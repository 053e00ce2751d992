-- uses: clean_flights
WITH causes AS (
    SELECT unnest(['Carrier', 'Weather', 'Nas', 'Security', 'Late Aircraft']) AS cause,
           unnest([1, 2, 3, 4, 5]) AS listed,
           coalesce(round(unnest([sum(CarrierDelay), sum(WeatherDelay), sum(NASDelay),
                                  sum(SecurityDelay), sum(LateAircraftDelay)])), 0)::BIGINT
                                      AS total_min
    FROM clean_flights
    WHERE ArrDelay > 0
), shares AS (
    SELECT *, (sum(total_min) OVER ())::BIGINT AS total,
           coalesce(round((100 * total_min / nullif(total, 0))::DECIMAL(30, 9), 2)::DOUBLE, 0)
               AS share_pct
    FROM causes
)
SELECT cause, (row_number() OVER (ORDER BY share_pct DESC, listed))::INT AS rank,
       total_min, share_pct, total AS total_delay_minutes
FROM shares
