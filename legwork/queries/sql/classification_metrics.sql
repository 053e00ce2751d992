-- uses: clean_flights, rotation_features
WITH scored (baseline, score, late) AS (
    SELECT 'dep_delay', DepDelay, ArrDelay > 15 FROM clean_flights WHERE Year = 2024
    UNION ALL
    SELECT 'inherited_delay', coalesce(inherited_delay, 0), ArrDelay > 15
    FROM rotation_features
    WHERE year(FlightDate) = 2024
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY baseline ORDER BY score)
               + (count(*) OVER (PARTITION BY baseline, score) - 1) / 2 AS mid_rank
    FROM scored
), counts AS (
    SELECT baseline, count(score) AS flights, count(*) FILTER (late) AS p, flights - p AS n,
           count(*) FILTER (late AND score > 15) AS tp,
           count(*) FILTER (NOT late AND score <= 15) AS tn,
           (sum(mid_rank) FILTER (late) - p * (p + 1) / 2) / nullif(p * n, 0) AS auc,
           p * 2 * tp / greatest(p + tp + n - tn, 1) + n * 2 * tn / greatest(n + tn + p - tp, 1)
               AS f1
    FROM (VALUES ('dep_delay'), ('inherited_delay')) AS baselines (baseline)
    LEFT JOIN ranked USING (baseline)
    GROUP BY baseline
)
SELECT baseline, flights, p AS late_flights, round(auc::DECIMAL(30, 9), 4)::DOUBLE AS auc,
       round((f1 / nullif(flights, 0))::DECIMAL(30, 9), 4)::DOUBLE AS f1,
       round(((tp + tn) / nullif(flights, 0))::DECIMAL(30, 9), 4)::DOUBLE AS accuracy
FROM counts
