-- uses: named_carriers
WITH profiles AS (
    SELECT airline, round(100 - rate, 1)::DOUBLE AS frequency,
           round(cause_minutes, 1)::DOUBLE AS severity,
           round((avg_dep_delay_min - avg_arr_delay_min)::DECIMAL(30, 9), 1)::DOUBLE AS recovery
    FROM named_carriers
)
SELECT *,
       round((avg(frequency) OVER ())::DECIMAL(30, 9), 1)::DOUBLE AS mean_frequency,
       round((avg(severity) OVER ())::DECIMAL(30, 9), 1)::DOUBLE AS mean_severity,
       ['Best', 'Frequent but Mild', 'Rare but Severe', 'Worst']
           [1 + (frequency > mean_frequency)::INT + 2 * (severity > mean_severity)::INT] AS quadrant
FROM profiles
