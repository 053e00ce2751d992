-- uses: build_features
WITH turns AS (
    SELECT outbound.Reporting_Airline AS airline, inbound.ArrDelay
        AS inbound_delay, outbound.DepDelay,
           (outbound.CRSDepTime // 100 - inbound.CRSArrTime // 100) * 60
               + outbound.CRSDepTime % 100 - inbound.CRSArrTime % 100 AS ground_time
    FROM build_features AS inbound
    JOIN build_features AS outbound USING (Tail_Number, FlightDate)
    WHERE outbound.flight_leg = inbound.flight_leg + 1 AND outbound.Origin = inbound.Dest
      AND inbound.CRSArrTime BETWEEN 0 AND 2400 AND inbound.CRSArrTime % 100 < 60
      AND outbound.CRSDepTime BETWEEN 0 AND 2400 AND outbound.CRSDepTime % 100 < 60
      AND NOT (inbound.CRSDepTime BETWEEN 0 AND 2400 AND inbound.CRSDepTime % 100 < 60
               AND inbound.CRSArrTime < inbound.CRSDepTime - 300)
)
SELECT airline,
       list_max(list_filter([0, 30, 45, 60, 90, 120], lambda cut: cut <= ground_time))
           AS turn_from_min,
       count(*) AS turns,
       count(*) FILTER (inbound_delay > 15) AS late_inbound,
       round((avg(inbound_delay) FILTER (inbound_delay > 15))::DECIMAL(30, 9), 2)::DOUBLE
           AS avg_inbound_delay_min,
       round((avg(DepDelay) FILTER (inbound_delay > 15))::DECIMAL(30, 9), 2)::DOUBLE
           AS avg_outbound_delay_min,
       round((avg(100 * (DepDelay <= 15)::INT)
           FILTER (inbound_delay > 15))::DECIMAL(30, 9), 2)::DOUBLE
           AS absorbed_pct
FROM turns
WHERE ground_time >= 0
GROUP BY 1, 2
