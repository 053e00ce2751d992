-- uses: route_report
SELECT there.Origin, there.Dest, there.avg_arr_delay_min, there.avg_dep_delay_min,
       there.on_time_rate_pct,
       back.avg_arr_delay_min AS return_avg_arr_delay_min,
       back.avg_dep_delay_min AS return_avg_dep_delay_min,
       back.on_time_rate_pct AS return_on_time_rate_pct,
       round((there.on_time_rate_pct - back.on_time_rate_pct)::DECIMAL(30, 9), 2)::DOUBLE
           AS on_time_gap,
       CASE WHEN on_time_gap > 0 THEN 'outbound' WHEN on_time_gap <= 0 THEN 'return' END AS better,
       len(list_filter([3, 8, 15], lambda cut: there.avg_arr_delay_min >= cut))::INT AS delay_band,
       len(list_filter([80, 85], lambda cut: there.on_time_rate_pct >= cut))::INT AS on_time_band
FROM route_report AS there
LEFT JOIN route_report AS back ON there.Origin = back.Dest AND there.Dest = back.Origin
