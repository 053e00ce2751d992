-- uses: clean_flights
SELECT 'by_month' AS section, Month AS bucket, strftime(FlightDate, '%b') AS label,
       count(*) AS total_flights,
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE AS avg_arr_delay_min,
       NULL::DOUBLE AS avg_dep_delay_min,
       round(avg(100 * (ArrDelay <= 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE AS on_time_rate_pct,
       (avg_arr_delay_min >= 4)::INT + (avg_arr_delay_min >= 8)::INT AS delay_band
FROM clean_flights
GROUP BY 2, 3
UNION ALL
SELECT 'by_weekday', DayOfWeek, strftime(FlightDate, '%a'), count(*),
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE, NULL,
       round(avg(100 * (ArrDelay <= 15)::INT)::DECIMAL(30, 9), 2)::DOUBLE, NULL
FROM clean_flights
GROUP BY 2, 3
UNION ALL
SELECT 'by_hour', floor(CRSDepTime / 100)::INT AS bucket, printf('%02d:00', bucket), count(*),
       round(avg(ArrDelay)::DECIMAL(30, 9), 2)::DOUBLE,
       round(avg(DepDelay)::DECIMAL(30, 9), 2)::DOUBLE, NULL, NULL
FROM clean_flights
GROUP BY 2
