-- Runs of consecutive days at High or worse per warehouse-cargo pair.
WITH days AS (
    SELECT warehouse_id, cargo_type_id, forecast_date, min(location_id) AS site,
           max(CASE risk_level WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 END) AS score
    FROM risk_assessments
    WHERE risk_level IN ('High', 'Very High')
    GROUP BY ALL
), runs AS (
    SELECT *, forecast_date - CAST(row_number() OVER (PARTITION BY warehouse_id, cargo_type_id
                                                      ORDER BY forecast_date) AS INTEGER) AS run
    FROM days
)
SELECT warehouse_id, cargo_type_id, min(site) AS location_id, min(forecast_date) AS streak_start,
       max(forecast_date) AS streak_end, count(*) AS days,
       CASE max(score) WHEN 4 THEN 'Very High' ELSE 'High' END AS worst_risk_level
FROM runs
GROUP BY warehouse_id, cargo_type_id, run
