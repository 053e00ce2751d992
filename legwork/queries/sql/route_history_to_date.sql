-- uses: clean_flights
SELECT DISTINCT Origin, Dest, FlightDate,
       count(*) OVER earlier AS prior_flights,
       avg(ArrDelay) OVER earlier AS prior_avg_delay,
       avg((ArrDelay <= 15)::INT) OVER earlier AS prior_on_time_rate
FROM clean_flights
WINDOW earlier AS (
    PARTITION BY Origin, Dest ORDER BY FlightDate
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
