-- uses: clean_flights
SELECT CASE grouping(Reporting_Airline) WHEN 1 THEN 'overall' ELSE 'by_carrier' END AS section,
       coalesce(Reporting_Airline, 'ALL') AS airline,
       count(*) AS delayed_flights,
       count(*) FILTER (LateAircraftDelay > 0) AS ripple_flights,
       round(avg(100 * (coalesce(LateAircraftDelay, 0) > 0)::INT)::DECIMAL(30, 9), 2)::DOUBLE
           AS propagation_rate_pct,
       round((avg(DepDelay - ArrDelay) FILTER (LateAircraftDelay > 0))::DECIMAL(30, 9), 2)::DOUBLE
           AS avg_recovery_min
FROM clean_flights
WHERE ArrDelay > 0
GROUP BY ROLLUP (Reporting_Airline)
