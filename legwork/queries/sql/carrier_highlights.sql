-- uses: named_carriers
WITH winners (highlight, airline, airline_name, value) AS (
    (SELECT 'best_on_time', airline, airline_name, rate
    FROM named_carriers ORDER BY 4 DESC, 2 LIMIT 1)
    UNION ALL
    (SELECT 'worst_on_time', airline, airline_name, rate FROM named_carriers ORDER BY 4, 2 LIMIT 1)
    UNION ALL
    (SELECT 'mildest', airline, airline_name, cause_minutes
    FROM named_carriers ORDER BY 4, 2 LIMIT 1)
    UNION ALL
    (SELECT 'severest', airline, airline_name, cause_minutes FROM named_carriers
     ORDER BY 4 DESC, 2 LIMIT 1)
)
SELECT * REPLACE (value::DOUBLE AS value),
       (SELECT round(avg(rate)::DECIMAL(30, 9), 1)::DOUBLE FROM named_carriers) AS mean_on_time_pct
FROM winners
